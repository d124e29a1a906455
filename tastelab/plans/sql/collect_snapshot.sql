SELECT * FROM first_fetched_tracks WHERE track_id IN (SELECT id FROM top_ranked WHERE entity = 'tracks')
