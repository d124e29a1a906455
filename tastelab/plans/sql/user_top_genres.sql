WITH tagged AS (
    SELECT user_id, genres, count(*) OVER (PARTITION BY user_id) AS total
    FROM plays
    JOIN (
        SELECT track_id,
               list_distinct([lower(trim(g, ' ')) FOR g IN string_split(artist_genres, ',') IF trim(g, ' ') <> ''])
                   AS genres
        FROM items
    ) USING (track_id)
    WHERE len(genres) > 0
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS rank, genre,
       count(*) AS plays, count(*) / total AS share
FROM (SELECT user_id, unnest(genres) AS genre, total FROM tagged)
GROUP BY user_id, genre, total QUALIFY rank <= 5
