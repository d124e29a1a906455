SELECT playlist_id, page_no, entries.position, track_id AS id, track_name AS name, artist,
       playlist_name AS playlist, audio.* EXCLUDE (response_id, position, track_id)
FROM entries
JOIN playlists USING (playlist_id)
JOIN (
    SELECT * FROM fetched_audio
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY response_id, position) = 1
) audio USING (track_id)
