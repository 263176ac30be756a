WITH about_policy AS (
    SELECT audiofile, datetime, policy_number, claim_number
    FROM ${current_call_fields}
    WHERE datetime IS NOT NULL AND policy_number <> 'NotFound'
)
SELECT lacking.audiofile, lacking.policy_number, lacking.datetime,
    source.claim_number AS suggested_claim, source.audiofile AS source_audiofile,
    (lacking.datetime - source.datetime)::INT AS days_before
FROM about_policy AS lacking
LEFT JOIN about_policy AS source
    ON source.policy_number = lacking.policy_number AND source.claim_number <> 'NotFound'
        AND lacking.datetime - source.datetime BETWEEN 0 AND 30
WHERE lacking.claim_number = 'NotFound'
QUALIFY row_number() OVER (
    PARTITION BY lacking.audiofile ORDER BY source.datetime DESC, source.audiofile DESC
) = 1
