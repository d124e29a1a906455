SELECT user_id, track_id, preference,
       (COLUMNS(* EXCLUDE (user_id, track_id, preference))
           - avg(COLUMNS(* EXCLUDE (user_id, track_id, preference))) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id, track_id, preference))) OVER (), 0), 1)
FROM (
    SELECT user_id, track_id, preference,
           coalesce(COLUMNS(* EXCLUDE (user_id, track_id, preference)),
                    median(COLUMNS(* EXCLUDE (user_id, track_id, preference))::DOUBLE) OVER ())
    FROM (SELECT * EXCLUDE (listen_count, primary_artist_id, artist_id) FROM interactions)
)
