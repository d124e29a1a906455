SELECT column_name, replace(replace(lower(cell.type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       count(*) AS n_rows,
       count(cell.text) FILTER (cell.type <> 'DOUBLE' OR isfinite(try_cast(cell.text AS DOUBLE))) AS n_non_null
FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM playlist_tracks)
    UNPIVOT (cell FOR column_name IN (*))
GROUP BY ALL
