SELECT artist_id, artist_name, genres, followers, popularity_artist, fetched_at
FROM (SELECT * FROM known_artists UNION ALL BY NAME SELECT * REPLACE (nullif(genres, '') AS genres) FROM fetched_artists)
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY fetched_at DESC NULLS LAST, response_id DESC, position DESC
) = 1
