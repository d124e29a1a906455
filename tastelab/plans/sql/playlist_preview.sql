SELECT * FROM playlist_tracks ORDER BY ALL NULLS LAST LIMIT 5
