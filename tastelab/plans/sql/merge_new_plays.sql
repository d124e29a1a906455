SELECT * FROM merged_plays
