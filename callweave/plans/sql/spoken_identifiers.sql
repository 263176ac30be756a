SELECT audiofile,
    list_distinct(flatten(list(
        regexp_extract_all(coalesce(conversation, ''), '\b(?:CLM|POL)[0-9]+\b')
    ))) AS spoken
FROM raw_calls
GROUP BY audiofile
