SELECT line_no, track_id,
       array_to_string([(c = coalesce(mode::VARCHAR, 'UNK'))::INT FOR c IN modes], '') AS mode_code,
       array_to_string([(c = coalesce(key::VARCHAR, 'UNK'))::INT FOR c IN keys], '') AS key_code,
       array_to_string([(c = coalesce(time_signature::VARCHAR, 'UNK'))::INT FOR c IN signatures], '')
           AS time_signature_code
FROM audio_features, (
    SELECT list_sort(list(DISTINCT coalesce(mode::VARCHAR, 'UNK'))) AS modes,
           list_sort(list(DISTINCT coalesce(key::VARCHAR, 'UNK'))) AS keys,
           list_sort(list(DISTINCT coalesce(time_signature::VARCHAR, 'UNK'))) AS signatures
    FROM playlist_tracks
)
