SELECT request_id, coalesce(n_liked, 0) AS n_liked, coalesce(n_known, 0) AS n_known, centroid[1] AS z_popularity,
       centroid[2] AS z_duration_ms, centroid[3] AS z_explicit
FROM rec_requests
LEFT JOIN (SELECT request_id, count(*) AS n_liked FROM liked GROUP BY ALL) USING (request_id)
LEFT JOIN centroids USING (request_id)
