SELECT * EXCLUDE (landed_at),
    count(*) OVER (PARTITION BY datetime, audiofile, conversation, presigned_url_path, duration)
        AS partition_rows,
    '<transcript>' || replace(conversation, '</transcript>', '&lt;/transcript&gt;')
        || '</transcript>' AS tagged_text,
    ${dialogue_head} || tagged_text || ${dialogue_tail} AS oneshot_prompt
FROM raw_calls
