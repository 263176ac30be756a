"""Schemas for the input tables and the target tables of a load."""

CALL_COLUMNS = (
    "datetime",
    "audiofile",
    "conversation",
    "presigned_url_path",
    "duration",
)

# Maximum length of a recording's file name in the enriched table, in code points.
MAX_FILE_NAME_LENGTH = 100

RAW_SCHEMA = (
    "datetime DATE, audiofile STRING, conversation STRING, presigned_url_path STRING,"
    " duration DOUBLE"
)

DIALOGUE_SCHEMA = f"{RAW_SCHEMA}, oneshot_prompt STRING, extracted_info STRING"

ENRICHED_SCHEMA = (
    f"datetime DATE, audio_file_name VARCHAR({MAX_FILE_NAME_LENGTH}), audio_full_file_path STRING,"
    " raw_conversation STRING, prompted_conversation STRING, duration DOUBLE,"
    " call_details VARIANT, call_summary STRING, call_sentiment DOUBLE, response_given DOUBLE"
)

QUARANTINE_SCHEMA = "source STRING, reason STRING, record STRING, header STRING"

# Maps dialogue table columns to their names in the enriched table.
ENRICHED_COLUMN_RENAMES = {
    "audiofile": "audio_file_name",
    "presigned_url_path": "audio_full_file_path",
    "conversation": "raw_conversation",
    "extracted_info": "prompted_conversation",
}

# Maps each of the four model tasks to its output column.
ANSWER_COLUMNS = {
    "dialogue": "extracted_info",
    "details": "call_details",
    "summary": "call_summary",
    "sentiment": "call_sentiment",
}
MODEL_TASKS = tuple(ANSWER_COLUMNS)

INPUT_SCHEMAS = {
    "raw_calls": f"{RAW_SCHEMA}, landed_at TIMESTAMP_NTZ",
    "landing_files": "file_name STRING, uploaded_at TIMESTAMP_NTZ, file_text STRING",
    "model_replies": (
        "reply_id BIGINT, audiofile STRING, task_name STRING, model_name STRING,"
        " requested_at TIMESTAMP_NTZ, latency_ms INT,"
        " token_usage STRUCT<prompt_tokens: INT, reply_tokens: INT>, error_code STRING,"
        " reply STRING"
    ),
    "call_changes": f"change_id BIGINT, changed_at TIMESTAMP_NTZ, change_kind STRING, {RAW_SCHEMA}",
    "call_reviews": (
        "review_id BIGINT, audiofile STRING, reviewer_id BIGINT, reviewed_at TIMESTAMP_NTZ,"
        " intent_label STRING, sentiment_label DOUBLE, quality_label STRING,"
        " resolved_label BOOLEAN, promoter_label INT"
    ),
    "speaker_samples": "sample_id BIGINT, sentence STRING, role_label STRING",
    "sentiment_words": "term STRING, valence INT",
}
