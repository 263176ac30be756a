SELECT * EXCLUDE (landed_at) FROM raw_calls
