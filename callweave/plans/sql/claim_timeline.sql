SELECT audiofile, claim_number, datetime, call_intent, (row_number() OVER in_order)::INT AS call_no,
    count(*) OVER (PARTITION BY claim_number) AS claim_calls,
    (datetime - lag(datetime) OVER in_order)::INT AS days_since_previous,
    lag(call_intent) OVER in_order AS previous_intent,
    (datetime - first(datetime) OVER in_order)::INT AS days_open
FROM ${current_call_fields}
WHERE datetime IS NOT NULL AND claim_number <> 'NotFound'
WINDOW in_order AS (PARTITION BY claim_number ORDER BY datetime, audiofile)
