SELECT representative, count(*) AS calls,
    avg(duration) FILTER (isfinite(duration) AND duration > 0) AS mean_duration,
    round(avg(call_sentiment), 9) AS mean_sentiment,
    avg(first_call_resolution) AS mean_resolution,
    sum(promoter_score) / count(*) AS mean_promoter,
    avg((call_quality = 'Good')::INT) AS good_share,
    if(calls >= 5, rank() OVER (PARTITION BY calls >= 5 ORDER BY mean_promoter DESC), NULL)::INT
        AS promoter_rank
FROM ${current_call_fields}
WHERE representative IS NOT NULL
GROUP BY representative
