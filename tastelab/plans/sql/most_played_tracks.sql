SELECT row_number() OVER (ORDER BY playcount DESC, track_id)::INT AS rank, track_id, track_name,
       artist_artist_name AS artist_name, playcount, listeners, repeat_listeners
FROM labeled
JOIN (
    SELECT track_id, count(*) AS listeners, count(*) FILTER (n >= 2) AS repeat_listeners FROM pairs GROUP BY ALL
) USING (track_id)
WHERE preferred = 1 QUALIFY rank <= 20
