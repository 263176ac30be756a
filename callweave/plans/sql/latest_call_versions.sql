SELECT *,
    count(*) OVER recording AS deliveries,
    count(DISTINCT conversation) OVER recording AS transcripts
FROM raw_calls
WHERE audiofile IS NOT NULL
WINDOW recording AS (PARTITION BY audiofile)
QUALIFY row_number() OVER (
    PARTITION BY audiofile
    ORDER BY landed_at DESC, conversation DESC NULLS LAST, presigned_url_path DESC NULLS LAST,
        datetime DESC NULLS LAST, duration DESC NULLS LAST
) = 1
