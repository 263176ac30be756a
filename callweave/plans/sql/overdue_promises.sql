WITH about_claim AS (
    SELECT audiofile, claim_number, datetime, promised_hours, call_intent,
        datetime + (promised_hours + 23) // 24 AS due_date
    FROM ${current_call_fields}
    WHERE datetime IS NOT NULL AND claim_number <> 'NotFound'
)
SELECT * EXCLUDE (call_intent),
    (
        SELECT min(datetime)
        FROM about_claim AS later
        WHERE later.claim_number = about_claim.claim_number AND later.call_intent = 'Claim Status'
            AND later.datetime > about_claim.due_date
    ) AS chased_on
FROM about_claim
WHERE promised_hours IS NOT NULL
