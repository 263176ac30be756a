WITH calls AS (FROM raw_calls)
SELECT audiofile, dialogue FROM calls LEFT JOIN ${transcript_dialogues} USING (conversation)
