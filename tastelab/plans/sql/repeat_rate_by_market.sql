SELECT country, product, count(DISTINCT user_id) AS n_users, sum(n)::BIGINT AS plays, count(*) AS n_pairs,
       count(*) FILTER (n >= 2) AS n_repeated, n_repeated / n_pairs AS repeat_rate
FROM pairs LEFT JOIN users USING (user_id) GROUP BY country, product
