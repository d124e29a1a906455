SELECT * EXCLUDE (response_id) FROM top_ranked
QUALIFY row_number() OVER (PARTITION BY user_id, entity, rank ORDER BY response_id) = 1
