SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY count(*) DESC, track_id)::INT AS rank, track_id,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, played_at::DATE AS play_date FROM plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL)
GROUP BY play_date, track_id QUALIFY rank <= 20
