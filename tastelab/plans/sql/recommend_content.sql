SELECT request_id, rank, track_id, track_name, artist_names, score_cb
FROM content_lists JOIN catalog USING (track_id) WHERE rank <= 20
