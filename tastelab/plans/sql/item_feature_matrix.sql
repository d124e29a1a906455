WITH joined AS (SELECT * FROM labeled LEFT JOIN known_audio USING (track_id)),
filled AS (
    SELECT track_id, if(isfinite(COLUMNS(* EXCLUDE (track_id))::DOUBLE), COLUMNS(* EXCLUDE (track_id)), 0)
    FROM (
        SELECT track_id, danceability, energy, acousticness, instrumentalness, liveness, speechiness, valence, tempo,
               loudness, popularity, artist_followers AS followers, artist_popularity_artist AS popularity_artist
        FROM joined
    )
),
scaled AS (
    SELECT track_id,
           (COLUMNS(* EXCLUDE (track_id)) - avg(COLUMNS(* EXCLUDE (track_id))) OVER ())
               / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (track_id))) OVER (), 0), 1)
    FROM filled
)
SELECT track_id, preferred, scaled.* EXCLUDE (track_id),
       (dense_rank() OVER (ORDER BY coalesce(mode::VARCHAR, 'UNK')) - 1)::INT AS mode_slot,
       (dense_rank() OVER (ORDER BY coalesce(key::VARCHAR, 'UNK')) - 1)::INT AS key_slot,
       (dense_rank() OVER (ORDER BY coalesce(time_signature::VARCHAR, 'UNK')) - 1)::INT AS time_signature_slot
FROM joined JOIN scaled USING (track_id)
