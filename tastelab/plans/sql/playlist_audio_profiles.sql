SELECT playlist, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       (avg(value) - overall_mean) / nullif(overall_std, 0) AS z
FROM plotted
JOIN (
    SELECT feature, avg(value) AS overall_mean, stddev_pop(value) AS overall_std FROM plotted GROUP BY ALL
) USING (feature)
WHERE playlist IS NOT NULL AND feature <> 'popularity'
GROUP BY playlist, feature, overall_mean, overall_std
