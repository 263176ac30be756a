WITH described AS (
    SELECT coalesce(strftime(datetime, '%Y-%m'), 'unknown') AS month,
        coalesce(lower(call_intent), 'unknown') AS intent,
        coalesce(call_quality, 'unknown') AS quality,
        first_call_resolution, promoter_score, claim_number
    FROM ${typed_call_details} JOIN ${latest_call_versions} USING (audiofile)
)
SELECT coalesce(month, 'ALL') AS call_month, coalesce(intent, 'ALL') AS call_intent,
    coalesce(quality, 'ALL') AS call_quality, count(*) AS calls,
    avg(first_call_resolution) AS mean_resolution, avg(promoter_score) AS mean_promoter,
    count(*) FILTER (claim_number <> 'NotFound') AS with_claim
FROM described
GROUP BY CUBE (month, intent, quality)
HAVING count(*) > 0
