SELECT run_id, model, threshold_pct,
       count(*) FILTER (label = 1 AND flagged) AS tp, count(*) FILTER (label <> 1 AND flagged) AS fp,
       count(*) FILTER (label = 1 AND NOT flagged) AS fn, count(*) FILTER (label <> 1 AND NOT flagged) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       tp / greatest(2 * tp + fp + fn, 1) + tn / greatest(2 * tn + fp + fn, 1) AS f1_macro
FROM (
    SELECT run_id, model, label, pct::INT AS threshold_pct, score > pct / 100 AS flagged
    FROM holdout_scores, range(101) thresholds(pct) WHERE NOT isnan(score)
)
GROUP BY run_id, model, threshold_pct
