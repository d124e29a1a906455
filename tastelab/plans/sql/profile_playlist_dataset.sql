SELECT column_name, coalesce(sum(copies) FILTER (value IS NOT NULL), 0)::BIGINT AS n, count(value) AS n_unique,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top,
       max(copies) FILTER (value IS NOT NULL) AS freq
FROM (
    SELECT column_name, value, count(*) AS copies
    FROM (SELECT id, name, artist, playlist, explicit::VARCHAR AS explicit FROM playlist_tracks)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    GROUP BY ALL
)
GROUP BY ALL
UNION ALL BY NAME
SELECT feature AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM playlist_numbers WHERE feature <> 'explicit' GROUP BY ALL
