SELECT * FROM first_fetched_tracks
