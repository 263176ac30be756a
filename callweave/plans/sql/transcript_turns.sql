WITH spoken AS (
    SELECT conversation, [line FOR line IN lines[if(has_header, 4, 1):] IF line <> ''] AS lines
    FROM ${transcript_lines}
), labelled AS (
    SELECT *, nullif(regexp_extract(line, '^(\pL+):', 1), '') AS label
    FROM (
        SELECT conversation, unnest(lines) AS line, generate_subscripts(lines, 1) AS turn_no
        FROM spoken
    )
)
SELECT conversation, turn_no::INT AS turn_no, label,
    CASE
        WHEN label IS NULL AND turn_no % 2 = 1 THEN 'representative'
        WHEN label = arg_min(label, turn_no) OVER (PARTITION BY conversation) THEN 'representative'
        ELSE 'customer'
    END AS speaker_role,
    trim(substr(line, coalesce(length(label) + 2, 1)), E' \t\r') AS utterance
FROM labelled
