FROM ${scan_table}
UNION ALL
SELECT datetime, audiofile, conversation, presigned_url_path, duration
FROM call_changes
WHERE change_kind = 'upsert'
