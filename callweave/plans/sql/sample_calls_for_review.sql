SELECT audiofile, representative, count(*) OVER (PARTITION BY representative) AS group_calls,
    group_calls / ceil(group_calls / 50) AS sample_weight
FROM ${current_call_fields}
QUALIFY row_number() OVER (PARTITION BY representative ORDER BY sha256(audiofile))
    <= ceil(group_calls / 50)
