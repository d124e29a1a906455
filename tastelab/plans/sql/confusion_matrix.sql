SELECT run_id, model, label, prediction, count(example_id) AS n
FROM (
    SELECT run_id, model, a.class AS label, b.class AS prediction
    FROM class_metrics a JOIN class_metrics b USING (run_id, model)
)
LEFT JOIN holdout_scores USING (run_id, model, label, prediction)
GROUP BY ALL
