SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n,
       CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value)
       END AS r
FROM playlist_numbers a JOIN playlist_numbers b USING (row_no) GROUP BY ALL
