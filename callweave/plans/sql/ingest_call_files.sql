SELECT * EXCLUDE (landed_at) FROM raw_calls
UNION ALL
FROM ${accepted_records}
