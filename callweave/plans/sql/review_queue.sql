SELECT audiofile, representative,
    (row_number() OVER (PARTITION BY representative ORDER BY call_sentiment, audiofile))::INT
        AS queue_no,
    datetime, call_sentiment, call_quality
FROM ${current_call_fields} ANTI JOIN call_reviews USING (audiofile)
WHERE representative IS NOT NULL AND call_sentiment < 0
QUALIFY queue_no <= 5
