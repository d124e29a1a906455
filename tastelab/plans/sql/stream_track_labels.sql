SELECT track_id, playcount, preferred, list(played_at ORDER BY played_at NULLS LAST)[2] AS preferred_since
FROM labeled LEFT JOIN plays USING (track_id) GROUP BY ALL
