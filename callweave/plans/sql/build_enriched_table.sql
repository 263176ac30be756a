WITH answers AS (
    SELECT audiofile AS answered,
        min(reply) FILTER (task_name = 'dialogue') AS dialogue,
        min(reply_id) FILTER (task_name = 'details') AS reply_id,
        min(reply) FILTER (task_name = 'summary') AS summary,
        trim(min(reply) FILTER (task_name = 'sentiment'), E' \t\n\f\r' || chr(11)) AS sentiment
    FROM ${newest_replies}
    GROUP BY audiofile
)
SELECT datetime, audiofile AS audio_file_name, presigned_url_path AS audio_full_file_path,
    conversation AS raw_conversation, dialogue AS prompted_conversation, duration, call_details,
    summary AS call_summary,
    if(regexp_full_match(sentiment, '-?\d+(\.\d+)?'), try_cast(sentiment AS DOUBLE), NULL)
        AS call_sentiment,
    NULL::DOUBLE AS response_given, json_kind AS details_kind
FROM ${accepted_calls}
LEFT JOIN answers ON answered = audiofile AND conversation IS NOT NULL
LEFT JOIN ${parse_model_json} USING (reply_id)
