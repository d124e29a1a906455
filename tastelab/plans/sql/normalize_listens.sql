SELECT * EXCLUDE (fetched_at) FROM reported
