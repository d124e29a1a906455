SELECT * FROM first_fetched_artists
