SELECT track_id, nullif(track_name, '') AS track_name, duration_ms, popularity,
       nullif(split_part(artist_ids, ',', 1), '') AS primary_artist_id,
       nullif(artist_name, '') AS artist_artist_name, followers AS artist_followers,
       coalesce(n, 0) AS playcount, (playcount >= 2)::INT AS preferred
FROM first_fetched_tracks
LEFT JOIN (
    SELECT * FROM first_fetched_artists WHERE artist_id IN (SELECT id FROM top_ranked WHERE entity = 'artists')
) ON artist_id = nullif(split_part(artist_ids, ',', 1), '')
LEFT JOIN (
    SELECT track_id, count(DISTINCT (user_id, played_at, artist_ids, nullif(context_type, ''))) AS n
    FROM reported GROUP BY ALL
) USING (track_id)
WHERE track_id IN (SELECT id FROM top_ranked WHERE entity = 'tracks' AND id <> '')
