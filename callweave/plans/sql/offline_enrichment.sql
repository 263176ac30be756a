-- The enriched rows of "calls" without the summary, whose choice of sentences is not stated here.
SELECT calls.* EXCLUDE (audiofile, presigned_url_path, conversation),
    audiofile AS audio_file_name, presigned_url_path AS audio_full_file_path,
    conversation AS raw_conversation, dialogue AS prompted_conversation,
    call_details, call_sentiment, claim_number, call_intent
FROM calls
LEFT JOIN ${transcript_dialogues} USING (conversation)
LEFT JOIN ${transcript_documents} USING (conversation)
LEFT JOIN ${transcript_sentiment} USING (conversation)
