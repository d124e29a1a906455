SELECT feature, count(*) - count(value) AS n_missing,
       count(value) FILTER (preference = 1) AS n_preferred, avg(value) FILTER (preference = 1) AS mean_preferred,
       count(value) FILTER (preference = 0) AS n_other, avg(value) FILTER (preference = 0) AS mean_other,
       nullif(corr(value, preference), 'NaN'::DOUBLE) AS r
FROM (SELECT COLUMNS(* EXCLUDE (user_id, track_id, primary_artist_id, artist_id))::DOUBLE FROM interactions)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (preference))))
GROUP BY ALL
