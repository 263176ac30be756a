WITH loaded AS (SELECT * EXCLUDE (landed_at) FROM ${accepted_calls}), winners AS ${winning_changes},
calls AS (
    SELECT *, 'kept' AS origin FROM loaded ANTI JOIN winners USING (audiofile)
    UNION ALL
    SELECT datetime, audiofile, conversation, presigned_url_path, duration,
        if(audiofile IN (SELECT audiofile FROM loaded), 'updated', 'inserted')
    FROM winners
    WHERE change_kind = 'upsert'
)
SELECT datetime, audio_file_name, audio_full_file_path, raw_conversation, prompted_conversation,
    duration, call_sentiment, origin
FROM ${offline_enrichment}
