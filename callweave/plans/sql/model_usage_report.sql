WITH tries AS (
    SELECT *,
        audiofile IS NOT NULL
            AND reply_id > min(reply_id) OVER (PARTITION BY audiofile, task_name) AS is_retry
    FROM (SELECT DISTINCT * FROM model_replies)
)
SELECT requested_at::DATE AS request_day, task_name, model_name, count(*) AS requests,
    count(error_code) AS failures, count(DISTINCT audiofile) AS calls,
    count(*) FILTER (is_retry) AS retries,
    coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(token_usage.reply_tokens), 0)::BIGINT AS reply_tokens,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100]
        AS p95_latency_ms
FROM tries
GROUP BY request_day, task_name, model_name
