WITH shown AS MATERIALIZED (
    WITH calls AS (FROM raw_calls)
    SELECT datetime, audio_file_name, audio_full_file_path, raw_conversation,
        coalesce(reply, prompted_conversation) AS prompted_conversation, duration, call_sentiment
    FROM ${offline_enrichment}
    LEFT JOIN ${newest_replies}
        ON audiofile = audio_file_name AND task_name = 'dialogue' AND raw_conversation IS NOT NULL
), records AS (
    WITH calls AS (SELECT prompted_conversation AS conversation FROM shown)
    SELECT conversation AS prompted_conversation, call_details FROM ${transcript_documents}
)
SELECT shown.* EXCLUDE (call_sentiment), call_details, call_sentiment
FROM shown LEFT JOIN records USING (prompted_conversation)
