SELECT track_id, count(*) FILTER (NOT is_new) AS playcount_before, count(*) AS playcount,
       (playcount_before >= 2)::INT AS preferred_before, (playcount >= 2)::INT AS preferred
FROM merged_plays SEMI JOIN tracks USING (track_id)
GROUP BY track_id HAVING bool_or(is_new)
