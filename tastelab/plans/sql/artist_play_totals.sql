SELECT primary_artist_id, artist_artist_name AS artist_name, count(DISTINCT track_id) AS n_tracks,
       count(DISTINCT track_id) FILTER (preferred = 1) AS n_preferred, count(user_id) AS playcount,
       count(DISTINCT user_id) AS listeners
FROM labeled LEFT JOIN plays USING (track_id) WHERE primary_artist_id IS NOT NULL GROUP BY ALL
