WITH replayed AS (SELECT user_id, track_id FROM pairs WHERE n >= 2),
tastes AS (
    SELECT user_id, [avg(vector[1]), avg(vector[2]), avg(vector[3])] AS centroid
    FROM replayed JOIN metadata_vectors USING (track_id) GROUP BY ALL
),
scored AS (
    SELECT user_id, track_id,
           coalesce(list_dot_product(centroid, vector)
               / nullif(sqrt(list_dot_product(centroid, centroid) * list_dot_product(vector, vector)), 0), 0)
               AS score_cb
    FROM tastes, metadata_vectors
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score_cb, 9) DESC, track_id)::INT AS rank,
       track_id, score_cb
FROM scored ANTI JOIN replayed USING (user_id, track_id) QUALIFY rank <= 20
