WITH newest AS (
    SELECT audiofile, max(reply_id) AS reply_id
    FROM model_replies JOIN ${parse_model_json} USING (reply_id)
    WHERE json_kind = 'object' AND audiofile IS NOT NULL
    GROUP BY audiofile
), members AS (
    SELECT reply_id,
        map_from_entries(list((json_key, json_value ->> '$')) FILTER (value_kind = 'string'))
            AS texts,
        map_from_entries(
            list((json_key, try_cast(json_value AS DOUBLE))) FILTER (value_kind = 'number')
        ) AS numbers
    FROM ${detail_members}
    GROUP BY reply_id
), typed AS (
    SELECT audiofile, reply_id,
        texts['Representative'] AS representative, texts['Customer'] AS customer_name,
        CASE
            WHEN regexp_full_match(texts['ClaimNumber'], 'CLM[0-9]+') THEN texts['ClaimNumber']
            WHEN texts['ClaimNumber'] IN ('NotFound', 'CL_NotAvailable', 'POL_NotAvailable')
                THEN 'NotFound'
        END AS claim_number,
        CASE
            WHEN regexp_full_match(texts['PolicyNumber'], 'POL[0-9]+') THEN texts['PolicyNumber']
            WHEN texts['PolicyNumber'] IN ('NotFound', 'CL_NotAvailable', 'POL_NotAvailable')
                THEN 'NotFound'
        END AS policy_number,
        CASE
            WHEN regexp_full_match(texts['CallIntent'], '\pL+ \pL+')
                AND lower(texts['CallIntent']) <> 'animal collision' THEN texts['CallIntent']
        END AS call_intent,
        texts['CallToAction'] AS call_to_action, texts['Issue'] AS issue,
        texts['Resolution'] AS resolution, texts['NextSteps'] AS next_steps,
        texts['ModeofUpdate'] AS mode_of_update, texts['PurposeOfCall'] AS purpose_of_call,
        texts['ResponseMode'] AS response_mode,
        CASE
            WHEN numbers['FirstCallResolution'] BETWEEN 0.01 AND 0.99
                THEN numbers['FirstCallResolution']
        END AS first_call_resolution,
        CASE
            WHEN texts['CallQuality'] IN ('Good', 'Average', 'Poor') THEN texts['CallQuality']
        END AS call_quality,
        CASE
            WHEN numbers['Net Promoter Score'] BETWEEN 10 AND 100
                AND numbers['Net Promoter Score'] % 1 = 0 THEN numbers['Net Promoter Score']::INT
        END AS promoter_score
    FROM newest LEFT JOIN members USING (reply_id)
)
SELECT *,
    concat_ws(
        ',',
        if(representative IS NULL, 'Representative', NULL),
        if(customer_name IS NULL, 'Customer', NULL),
        if(claim_number IS NULL, 'ClaimNumber', NULL),
        if(policy_number IS NULL, 'PolicyNumber', NULL),
        if(call_intent IS NULL, 'CallIntent', NULL),
        if(call_to_action IS NULL, 'CallToAction', NULL),
        if(issue IS NULL, 'Issue', NULL),
        if(resolution IS NULL, 'Resolution', NULL),
        if(next_steps IS NULL, 'NextSteps', NULL),
        if(mode_of_update IS NULL, 'ModeofUpdate', NULL),
        if(purpose_of_call IS NULL, 'PurposeOfCall', NULL),
        if(response_mode IS NULL, 'ResponseMode', NULL),
        if(first_call_resolution IS NULL, 'FirstCallResolution', NULL),
        if(call_quality IS NULL, 'CallQuality', NULL),
        if(promoter_score IS NULL, 'Net Promoter Score', NULL)
    ) AS bad_keys
FROM typed
