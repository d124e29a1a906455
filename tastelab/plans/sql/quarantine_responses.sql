SELECT source, response_id, user_id,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (try_cast(body AS JSON) ->> 'error') IS NOT NULL THEN 'error'
            WHEN (try_cast(body AS JSON) ->> expected) IS NULL THEN 'no_data'
       END AS reason
FROM (
    SELECT 'profile_pages' AS source, 'id' AS expected, response_id, user_id, body FROM profile_pages
    UNION ALL SELECT 'top_pages', 'items', response_id, user_id, body FROM top_pages
    UNION ALL SELECT 'recent_pages', 'items', response_id, user_id, body FROM recent_pages
    UNION ALL SELECT 'detail_batches', entity, response_id, user_id, body FROM detail_batches
    UNION ALL SELECT 'playlist_pages', 'items', response_id, user_id, body FROM playlist_pages
)
WHERE reason IS NOT NULL
