SELECT playlist_id, track_total AS declared_total, count(page_no) AS n_pages,
       coalesce(sum(len(elements)), 0)::BIGINT AS n_entries,
       CASE WHEN n_pages = 0 THEN 'not_fetched'
            WHEN list(page_no ORDER BY page_no) <> range(n_pages) THEN 'pages_missing'
            WHEN last(next_page ORDER BY page_no) IS NOT NULL THEN 'pages_missing'
            WHEN track_total <> n_entries THEN 'total_differs'
            ELSE 'complete'
       END AS status
FROM playlists LEFT JOIN entry_pages USING (playlist_id)
GROUP BY playlist_id, track_total
