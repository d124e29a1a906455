SELECT items.*, coalesce(n, 0) AS playcount, (playcount >= 2)::INT AS preferred
FROM items LEFT JOIN (SELECT track_id, count(*) AS n FROM listens GROUP BY ALL) USING (track_id)
