SELECT landed_at::DATE AS landing_day, count(*) AS row_count,
    count(DISTINCT (datetime, audiofile, conversation, presigned_url_path, duration))
        AS distinct_rows,
    count(*) - count(datetime) AS no_date,
    count(*) - count(audiofile) AS no_name,
    count(*) - count(presigned_url_path) AS no_link,
    count(*) FILTER (regexp_full_match(coalesce(conversation, ''), '[ \t\r\n]*')) AS no_text,
    count(*) FILTER (length(audiofile) > 100) AS long_names,
    count(*) FILTER ((isfinite(duration) AND duration > 0) IS NOT TRUE) AS bad_durations,
    count(*) FILTER (landed_at::DATE - datetime > 2) AS late_rows,
    max(length(conversation))::INT AS longest_text
FROM raw_calls
GROUP BY landing_day
