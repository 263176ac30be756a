WITH pairs AS (
    SELECT audiofile, reply_id,
        [lower(word) FOR word IN regexp_extract_all(conversation, '[\pL0-9]+')] AS spoken,
        [lower(word) FOR word IN regexp_extract_all(reply, '[\pL0-9]+')] AS written
    FROM ${latest_call_versions} JOIN ${newest_replies} USING (audiofile)
    WHERE task_name = 'dialogue' AND conversation IS NOT NULL
), shared AS (
    SELECT audiofile, count(*) AS words
    FROM (
        SELECT audiofile, unnest(spoken) FROM pairs
        INTERSECT ALL
        SELECT audiofile, unnest(written) FROM pairs
    )
    GROUP BY audiofile
)
SELECT audiofile, reply_id, len(spoken)::INT AS transcript_words,
    len(written)::INT AS dialogue_words, coalesce(words, 0)::INT AS kept_words,
    kept_words / nullif(transcript_words, 0) AS kept_share
FROM pairs LEFT JOIN shared USING (audiofile)
