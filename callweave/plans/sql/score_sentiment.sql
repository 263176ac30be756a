WITH calls AS (FROM raw_calls)
SELECT audiofile, valence_sum, call_sentiment
FROM calls LEFT JOIN ${transcript_sentiment} USING (conversation)
