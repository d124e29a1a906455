SELECT context_type, (isodow(played_at) - 1)::INT AS dow, hour(played_at)::INT AS hour, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(*) / sum(count(*)) OVER (PARTITION BY context_type) AS share
FROM plays WHERE played_at IS NOT NULL GROUP BY 1, 2, 3
