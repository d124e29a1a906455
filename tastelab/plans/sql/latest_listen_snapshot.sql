SELECT user_id, position, response_id, played_at, track_id, context_type FROM reported
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1
