WITH summaries AS (
    SELECT *, list_distinct(regexp_extract_all(reply, '\b(?:CLM|POL)[0-9]+\b')) AS written
    FROM ${newest_replies}
    WHERE task_name = 'summary'
), compared AS (
    SELECT audiofile, reply_id, len(spoken)::INT AS spoken_count,
        list_sort([one FOR one IN spoken IF NOT list_contains(written, one)]) AS lost,
        list_sort([one FOR one IN written IF NOT list_contains(spoken, one)]) AS gained
    FROM summaries JOIN ${spoken_identifiers} USING (audiofile)
)
SELECT audiofile, reply_id, spoken_count, coalesce(array_to_string(lost, ','), '') AS dropped,
    coalesce(array_to_string(gained, ','), '') AS invented, len(lost || gained) = 0 AS faithful
FROM compared
