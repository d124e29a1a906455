SELECT unnest(['avg_popularity', 'avg_duration_ms']) AS metric, unnest([avg(popularity), avg(duration_ms)]) AS value
FROM labeled WHERE preferred = 1 HAVING count(*) > 0
