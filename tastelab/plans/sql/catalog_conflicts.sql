SELECT 'tracks' AS source, track_id AS id, count(*) AS n_rows,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no)))) AS n_versions, min(line_no) AS kept_line_no,
       concat_ws(',',
           if(count(DISTINCT [track_name]) > 1, 'track_name', NULL),
           if(count(DISTINCT [album_id]) > 1, 'album_id', NULL),
           if(count(DISTINCT [album_name]) > 1, 'album_name', NULL),
           if(count(DISTINCT [album_release_date]) > 1, 'album_release_date', NULL),
           if(count(DISTINCT [artist_ids]) > 1, 'artist_ids', NULL),
           if(count(DISTINCT [artist_names]) > 1, 'artist_names', NULL),
           if(count(DISTINCT [duration_ms]) > 1, 'duration_ms', NULL),
           if(count(DISTINCT [popularity]) > 1, 'popularity', NULL),
           if(count(DISTINCT [explicit]) > 1, 'explicit', NULL)
       ) AS differing
FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id HAVING n_rows > 1
UNION ALL
SELECT 'artists', artist_id, count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE (line_no)))), min(line_no),
       concat_ws(',',
           if(count(DISTINCT [artist_name]) > 1, 'artist_name', NULL),
           if(count(DISTINCT [genres]) > 1, 'genres', NULL),
           if(count(DISTINCT [followers]) > 1, 'followers', NULL),
           if(count(DISTINCT [popularity_artist]) > 1, 'popularity_artist', NULL)
       )
FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
