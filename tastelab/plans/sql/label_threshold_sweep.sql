SELECT threshold::INT AS threshold, count(*) FILTER (playcount >= threshold) AS n_preferred,
       count(*) FILTER (playcount < threshold) AS n_other,
       (n_preferred > 0)::INT + (n_other > 0)::INT AS n_classes, least(n_preferred, n_other) >= 2 AS can_stratify
FROM range(1, 11) thresholds(threshold) LEFT JOIN labeled ON true GROUP BY threshold
