WITH calls AS (FROM raw_calls)
SELECT datetime, audiofile, representative, customer_name, claim_number, policy_number,
    call_intent, call_sentiment
FROM ${raw_call_fields} LEFT JOIN ${transcript_sentiment} USING (conversation)
