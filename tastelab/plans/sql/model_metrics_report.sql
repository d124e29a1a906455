SELECT m.*, roc_auc,
       row_number() OVER (PARTITION BY run_id ORDER BY round(f1_macro, 9) DESC, first_order, model) = 1 AS is_best
FROM (
    SELECT run_id, model, sum(support)::BIGINT AS n, sum(tp) / n AS accuracy, sum(f1 * support) / n AS f1_weighted,
           avg(f1) AS f1_macro, sum("precision" * support) / n AS precision_weighted,
           sum(recall * support) / n AS recall_weighted
    FROM class_metrics GROUP BY run_id, model
) m
JOIN roc_areas USING (run_id, model)
JOIN (SELECT run_id, model, min(model_order) AS first_order FROM holdout_scores GROUP BY ALL) USING (run_id, model)
