WITH versions AS (
    SELECT track_id, nullif(COLUMNS('^(track_name|album_|artist_).*'), '') AS '\0', duration_ms, popularity,
           explicit, is_update
    FROM (
        SELECT *, false AS is_update FROM catalog
        UNION ALL BY NAME
        SELECT *, true AS is_update FROM fetched_tracks
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
    )
)
SELECT * EXCLUDE (is_update, copies),
       CASE WHEN copies = 2 THEN 'unchanged'
            WHEN NOT is_update THEN 'kept'
            WHEN count(*) OVER (PARTITION BY track_id) = 2 THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM (SELECT * EXCLUDE (is_update), max(is_update) AS is_update, count(*) AS copies FROM versions GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY is_update DESC) = 1
