SELECT line_no, nullif(COLUMNS('^(track|album|artist)_.*'), '') AS '\0', duration_ms, popularity, explicit
FROM tracks
