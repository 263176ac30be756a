WITH texts AS (
    SELECT md5(conversation) AS text_id, regexp_extract_all(conversation, '\w+|\W+') AS parts
    FROM (SELECT DISTINCT conversation FROM raw_calls)
), tokens AS (
    SELECT *,
        1 - length(token) + sum(length(token)) OVER (PARTITION BY text_id ORDER BY place)
            AS start_at
    FROM (SELECT text_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place FROM texts)
), mentions AS (
    SELECT *, row_number() OVER (PARTITION BY text_id ORDER BY place) AS mention_no
    FROM tokens
    WHERE regexp_full_match(token, '(CLM|POL)[0-9]+')
)
SELECT datetime, audiofile, mention_no::INT AS mention_no, token AS identifier,
    start_at::INT AS start_at
FROM raw_calls JOIN mentions ON text_id = md5(conversation)
