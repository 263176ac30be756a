WITH labels AS (
    SELECT audiofile, arg_max(intent_label, review_id) AS intent_label
    FROM call_reviews
    WHERE intent_label IS NOT NULL
    GROUP BY audiofile
), counts AS (
    SELECT intent_label, term, count(DISTINCT audiofile) AS intent_calls,
        (sum(intent_calls) OVER (PARTITION BY term))::BIGINT AS all_calls
    FROM (
        SELECT audiofile, intent_label,
            lower(unnest(regexp_extract_all(conversation, '\pL+'))) AS term
        FROM ${latest_call_versions} JOIN labels USING (audiofile)
    )
    GROUP BY intent_label, term
)
SELECT intent_label, term,
    (row_number() OVER (
        PARTITION BY intent_label ORDER BY intent_calls / all_calls DESC, intent_calls DESC, term
    ))::INT AS term_rank,
    intent_calls, all_calls, intent_calls / all_calls AS term_precision
FROM counts
WHERE intent_calls >= 5
QUALIFY term_rank <= 20
