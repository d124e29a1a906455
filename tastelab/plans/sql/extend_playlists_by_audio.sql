WITH measures AS (
    SELECT * FROM (SELECT * EXCLUDE (mode, key, time_signature) FROM known_audio)
        UNPIVOT (x FOR axis IN (COLUMNS(* EXCLUDE (track_id))))
    WHERE isfinite(x) QUALIFY count(*) OVER (PARTITION BY track_id) = 9
),
scaled AS (
    SELECT track_id, axis, coalesce((x - avg(x) OVER feature) / nullif(stddev_pop(x) OVER feature, 0), 0) AS z
    FROM measures WINDOW feature AS (PARTITION BY axis)
),
members AS (SELECT playlist, id AS track_id FROM playlist_tracks WHERE playlist IS NOT NULL),
scored AS (
    SELECT playlist, track_id, coalesce(sum(mean * z) / nullif(sqrt(sum(mean * mean) * sum(z * z)), 0), 0) AS score
    FROM (SELECT playlist, axis, avg(z) AS mean FROM members JOIN scaled USING (track_id) GROUP BY ALL)
    JOIN scaled USING (axis) GROUP BY ALL
)
SELECT playlist, row_number() OVER (PARTITION BY playlist ORDER BY round(score, 9) DESC, track_id)::INT AS rank,
       track_id, score
FROM scored ANTI JOIN members USING (playlist, track_id) QUALIFY rank <= 20
