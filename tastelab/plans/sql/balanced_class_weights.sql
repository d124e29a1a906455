SELECT user_id, track_id, preference,
       count(*) OVER () / (count(DISTINCT preference) OVER () * count(*) OVER (PARTITION BY preference)) AS weight
FROM behaviour
