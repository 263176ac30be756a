SELECT * EXCLUDE (header, fields, outcome)
FROM ${landed_records}
WHERE outcome NOT IN ('wrong_header', 'field_count')
