SELECT feature, point, x, if(raw < 1e-12, 0, raw) AS density, density * n * width / 20 AS curve
FROM (
    SELECT feature, point, x, n, width, sum(exp(-(((x - value) / h) ** 2) / 2)) / sqrt(2 * pi()) / (n * h) AS raw
    FROM plotted
    JOIN (
        SELECT *, lo + point * width / 199 AS x
        FROM (
            SELECT feature, count(value) AS n, min(value) AS lo, max(value) - min(value) AS width,
                   stddev_samp(value) * pow(count(value), -0.2) AS h, unnest(range(200))::INT AS point
            FROM plotted GROUP BY feature HAVING width > 0
        )
    ) USING (feature)
    GROUP BY feature, point, x, n, width, h
)
