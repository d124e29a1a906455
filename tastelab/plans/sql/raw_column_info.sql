WITH cells AS (
    SELECT 'tracks' AS table_name, *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM tracks)
        UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'artists', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM artists)
        UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'listens', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM utc_listens)
        UNPIVOT (cell FOR column_name IN (*))
)
SELECT table_name, column_name, replace(lower(cell.type), 'varchar', 'string') AS data_type, count(*) AS n_rows,
       count(cell.text) AS n_non_null, count(DISTINCT cell.text) AS n_distinct
FROM cells GROUP BY ALL
