SELECT audiofile, gave_name, asked_number, showed_care, closed_well, call_quality
FROM ${raw_call_fields}
