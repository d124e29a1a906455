SELECT entity, id, count(user_id) AS plays, count(DISTINCT user_id) AS listeners
FROM (
    SELECT 'tracks' AS entity, track_id AS id, user_id FROM plays ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'audio_features', track_id, user_id
    FROM (SELECT track_id, user_id FROM plays UNION ALL SELECT track_id, NULL FROM tracks)
    ANTI JOIN audio_features USING (track_id)
    UNION ALL
    SELECT 'artists', artist_id, user_id
    FROM (SELECT unnest(list_distinct(string_split(artist_ids, ','))) AS artist_id, user_id FROM plays)
    ANTI JOIN artists USING (artist_id)
)
WHERE id <> '' GROUP BY ALL
