WITH owed AS (
    SELECT audiofile, min(landed_at) AS waiting_since,
        unnest(['dialogue', 'details', 'summary', 'sentiment']) AS task_name
    FROM raw_calls
    WHERE audiofile IS NOT NULL AND conversation IS NOT NULL
    GROUP BY audiofile
)
SELECT audiofile, task_name, if(count(reply_id) = 0, 'never_sent', 'failed') AS backlog_state,
    count(DISTINCT reply_id) AS tries, last(error_code ORDER BY reply_id) AS last_error,
    waiting_since
FROM owed LEFT JOIN model_replies USING (audiofile, task_name)
GROUP BY audiofile, task_name, waiting_since
HAVING count(reply) = 0
