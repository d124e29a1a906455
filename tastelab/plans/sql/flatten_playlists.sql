SELECT user_id, playlist_id, playlist_name, track_total FROM listings
QUALIFY row_number() OVER (PARTITION BY user_id, playlist_id ORDER BY response_id, position) = 1
