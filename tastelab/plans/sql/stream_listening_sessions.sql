SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS n_tracks
FROM (
    SELECT *, count(*) FILTER (idle > INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no
    FROM (
        SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS idle
        FROM plays WHERE played_at IS NOT NULL
    )
)
GROUP BY user_id, session_no
