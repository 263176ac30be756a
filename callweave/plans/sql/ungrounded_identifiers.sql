WITH fields AS (
    SELECT audiofile, spoken, unnest(['claim', 'policy']) AS field_name,
        unnest(['CLM', 'POL']) AS prefix, unnest([claim_number, policy_number]) AS model_value
    FROM ${typed_call_details} JOIN ${spoken_identifiers} USING (audiofile)
)
SELECT audiofile, field_name, model_value,
    len([one FOR one IN spoken IF starts_with(one, prefix)])::INT AS spoken_count,
    CASE
        WHEN model_value IS NULL THEN 'invalid'
        WHEN model_value = 'NotFound' THEN if(spoken_count = 0, 'absent', 'missed')
        ELSE if(list_contains(spoken, model_value), 'grounded', 'invented')
    END AS verdict
FROM fields
