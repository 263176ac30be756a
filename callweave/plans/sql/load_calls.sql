WITH calls AS ${accepted_records}
SELECT datetime, audio_file_name, audio_full_file_path, raw_conversation, prompted_conversation,
    duration, call_details, call_sentiment, NULL::DOUBLE AS response_given
FROM ${offline_enrichment}
