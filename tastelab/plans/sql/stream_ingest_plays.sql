SELECT DISTINCT user_id, played_at, track_id, artist_ids, context_type FROM reported
