WITH renamed AS (
    SELECT fields,
        [
            CASE lower(name)
                WHEN 'call_date' THEN 'datetime' WHEN 'transcript' THEN 'conversation'
                ELSE lower(name)
            END
            FOR name IN header
        ] AS names
    FROM ${landed_records}
    WHERE outcome <> 'accepted'
), repaired AS (
    SELECT
        regexp_replace(
            fields[list_position(names, 'datetime')], '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1'
        ) AS day,
        fields[list_position(names, 'audiofile')] AS audiofile,
        fields[list_position(names, 'conversation')] AS conversation,
        fields[list_position(names, 'presigned_url_path')] AS presigned_url_path,
        replace(fields[list_position(names, 'duration')], ',', '.') AS seconds
    FROM renamed
    WHERE len(fields) = len(names) AND [1, 1, 1, 1, 1] = [
        len([name FOR name IN names IF name = wanted])
        FOR wanted IN ['datetime', 'audiofile', 'conversation', 'presigned_url_path', 'duration']
    ]
), calls AS MATERIALIZED (
    SELECT *, false AS recovered FROM ${accepted_records}
    UNION ALL
    SELECT try_cast(day AS DATE) AS datetime, audiofile, conversation, presigned_url_path,
        try_cast(seconds AS DOUBLE), true
    FROM repaired
    WHERE (day IS NULL OR regexp_full_match(day, '\d{4}-\d\d-\d\d') AND datetime >= '0001-01-01')
        AND (seconds IS NULL OR regexp_full_match(seconds, '-?\d+(\.\d+)?'))
        AND (audiofile IS NULL OR length(audiofile) <= 100)
)
SELECT datetime, audio_file_name, audio_full_file_path, raw_conversation, prompted_conversation,
    duration, call_sentiment, recovered
FROM ${offline_enrichment}
