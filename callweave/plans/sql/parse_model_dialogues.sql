WITH replies AS (
    SELECT DISTINCT reply_id, [trim(line, E' \t\r') FOR line IN string_split(reply, E'\n')] AS lines
    FROM model_replies
    WHERE task_name = 'dialogue'
), headed AS (
    SELECT *,
        [
            n FOR n IN range(1, len(lines))
            IF starts_with(lines[n], 'Representative:') AND starts_with(lines[n + 1], 'Customer:')
                AND lines[n + 2] = ''
        ][1] AS header_at
    FROM replies
), lines AS (
    SELECT reply_id, header_at, generate_subscripts(lines, 1) AS line_no,
        regexp_extract(unnest(lines), '^\*? *(\pL+) *:(.*)', ['speaker', 'rest']) AS turn,
        split_part(trim(lines[header_at][16:], E' \t\r'), ' ', 1) AS own_name,
        split_part(trim(lines[header_at + 1][10:], E' \t\r'), ' ', 1) AS other_name
    FROM headed
)
SELECT reply_id, (row_number() OVER (PARTITION BY reply_id ORDER BY line_no))::INT AS turn_no,
    turn.speaker AS speaker,
    CASE
        WHEN turn.speaker IN ('Representative', own_name) THEN 'representative'
        WHEN turn.speaker IN ('Customer', other_name) THEN 'customer'
    END AS speaker_role,
    trim(turn.rest, E' \t\r') AS utterance
FROM lines
WHERE turn.speaker <> '' AND (line_no - header_at IN (0, 1)) IS NOT TRUE
