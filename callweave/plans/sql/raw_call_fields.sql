WITH calls AS (FROM raw_calls)
FROM calls LEFT JOIN ${transcript_documents} USING (conversation)
