SELECT run_id, model, class::VARCHAR AS line, "precision", recall, f1, support FROM class_metrics
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, avg((label = prediction)::INT), count(*)
FROM holdout_scores GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM class_metrics GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted avg', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM class_metrics GROUP BY run_id, model
