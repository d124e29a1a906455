SELECT user_id, count(*) AS n_preferred, avg(popularity) AS avg_popularity, avg(duration_ms) AS avg_duration_ms
FROM pairs JOIN catalog USING (track_id) WHERE n >= 2 GROUP BY ALL
