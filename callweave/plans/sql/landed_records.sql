SELECT file_name, header, fields,
    if(
        regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND fields[1] >= '0001',
        try_cast(fields[1] AS DATE), NULL
    ) AS datetime,
    fields[2] AS audiofile, fields[3] AS conversation, fields[4] AS presigned_url_path,
    if(regexp_full_match(fields[5], '-?\d+(\.\d+)?'), try_cast(fields[5] AS DOUBLE), NULL)
        AS duration,
    CASE
        WHEN [lower(name) FOR name IN header] IS DISTINCT FROM
            ['datetime', 'audiofile', 'conversation', 'presigned_url_path', 'duration']
            THEN 'wrong_header'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN fields[1] IS NOT NULL AND datetime IS NULL THEN 'bad_date'
        WHEN fields[5] IS NOT NULL AND duration IS NULL THEN 'bad_duration'
        WHEN length(audiofile) > 100 THEN 'name_too_long'
        ELSE 'accepted'
    END AS outcome
FROM ${landed_fields}
WHERE record_no > 1
