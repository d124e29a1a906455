SELECT playlist_id, row_number() OVER (PARTITION BY playlist_id ORDER BY page_no, position)::INT AS entry_no,
       track_id, track_name, artist
FROM entries WHERE track_id IS NOT NULL OR track_name IS NOT NULL
