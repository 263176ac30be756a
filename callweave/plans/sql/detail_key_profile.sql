WITH objects AS (
    SELECT reply_id, model_name, count(*) OVER (PARTITION BY model_name) AS model_objects
    FROM (SELECT DISTINCT reply_id, model_name FROM model_replies)
    JOIN ${parse_model_json} USING (reply_id)
    WHERE json_kind = 'object'
)
SELECT model_name, json_key, value_kind, count(*) AS replies, count(*) / model_objects AS share,
    json_key IN (
        'Representative', 'Customer', 'ClaimNumber', 'PolicyNumber', 'CallIntent', 'CallToAction',
        'Issue', 'Resolution', 'NextSteps', 'ModeofUpdate', 'PurposeOfCall', 'ResponseMode',
        'FirstCallResolution', 'CallQuality', 'Net Promoter Score'
    ) AS expected
FROM objects JOIN ${detail_members} USING (reply_id)
GROUP BY model_name, json_key, value_kind, model_objects
