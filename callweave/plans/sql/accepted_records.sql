SELECT datetime, audiofile, conversation, presigned_url_path, duration
FROM ${landed_records}
WHERE outcome = 'accepted'
