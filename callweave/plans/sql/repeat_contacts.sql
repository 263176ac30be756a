SELECT audiofile, policy_number, datetime,
    count(*) OVER (by_day RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 7 DAY FOLLOWING)
        AS later_calls,
    min(datetime) OVER (by_day RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING)
        AS next_call_date,
    resolved,
    if(later_calls = 0, if(resolved, 'held', 'silent'), if(resolved, 'reopened', 'chased'))
        AS outcome
FROM ${current_call_fields}
WHERE datetime IS NOT NULL AND policy_number <> 'NotFound'
WINDOW by_day AS (PARTITION BY policy_number ORDER BY datetime)
