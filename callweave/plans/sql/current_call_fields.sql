WITH calls AS ${latest_call_versions}
FROM calls
JOIN ${transcript_fields} USING (conversation)
JOIN ${transcript_sentiment} USING (conversation)
