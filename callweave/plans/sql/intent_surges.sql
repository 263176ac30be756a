WITH daily AS (
    SELECT datetime, call_intent, count(*) AS calls
    FROM ${raw_call_fields}
    WHERE datetime IS NOT NULL AND conversation IS NOT NULL
    GROUP BY datetime, call_intent
), with_history AS (
    SELECT *,
        CASE WHEN datetime >= (SELECT min(datetime) + 28 FROM daily) THEN (
            SELECT coalesce(sum(calls), 0)
            FROM daily AS earlier
            WHERE earlier.call_intent = daily.call_intent
                AND daily.datetime - earlier.datetime BETWEEN 1 AND 28
        ) END AS recent
    FROM daily
)
SELECT datetime, call_intent, calls, recent / 28 AS baseline,
    (calls >= 10 AND 28 * calls > 3 * recent) IS TRUE AS surge
FROM with_history
