SELECT user_id, track_id, timed AS plays, sqrt(sum(timed * timed) OVER (PARTITION BY user_id)) AS user_norm
FROM pairs
