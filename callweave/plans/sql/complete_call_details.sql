WITH offered AS (
    SELECT rules.*,
        {
            representative: CASE
                WHEN contains(conversation, nullif(model.representative, ''))
                    THEN model.representative
            END,
            customer_name: CASE
                WHEN contains(conversation, nullif(model.customer_name, ''))
                    THEN model.customer_name
            END,
            claim_number: if(model.claim_number IN mentions, model.claim_number, NULL),
            policy_number: if(model.policy_number IN mentions, model.policy_number, NULL),
            call_intent: model.call_intent,
            call_quality: model.call_quality,
            promoter_score: model.promoter_score
        } AS usable
    FROM ${current_call_fields} AS rules LEFT JOIN ${typed_call_details} AS model USING (audiofile)
)
SELECT audiofile,
    coalesce(usable.representative, representative) AS representative,
    coalesce(usable.customer_name, customer_name) AS customer_name,
    coalesce(usable.claim_number, claim_number) AS claim_number,
    coalesce(usable.policy_number, policy_number) AS policy_number,
    coalesce(usable.call_intent, call_intent) AS call_intent,
    coalesce(usable.call_quality, call_quality) AS call_quality,
    coalesce(usable.promoter_score, promoter_score) AS promoter_score,
    list_count([
        usable.representative, usable.customer_name, usable.claim_number, usable.policy_number,
        usable.call_intent, usable.call_quality, usable.promoter_score::VARCHAR
    ])::INT AS model_fields
FROM offered
