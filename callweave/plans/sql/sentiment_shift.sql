WITH turns AS (
    WITH calls AS (FROM raw_calls)
    SELECT *, speaker_role = 'customer' AS own,
        len(regexp_extract_all(utterance, '\pL+')) AS word_count,
        row_number() OVER (speaker ORDER BY turn_no) <= count(*) OVER speaker // 2 AS early
    FROM ${transcript_turns}
    WINDOW speaker AS (PARTITION BY conversation, speaker_role)
), scores AS (
    WITH calls AS (SELECT utterance AS conversation FROM turns)
    SELECT conversation AS utterance, valence_sum FROM ${transcript_sentiment}
), halves AS (
    SELECT conversation, (count(*) FILTER (own))::INT AS customer_turns,
        (sum(valence_sum) FILTER (own AND early))::BIGINT AS opening_valence,
        (sum(valence_sum) FILTER (own AND NOT early))::BIGINT AS closing_valence,
        sum(word_count) FILTER (own) / nullif(sum(word_count), 0) AS customer_talk_share
    FROM turns JOIN scores USING (utterance)
    GROUP BY conversation
)
SELECT audiofile, customer_turns, opening_valence, closing_valence,
    ['worse', 'level', 'better'][2 + sign(closing_valence - opening_valence)] AS trend,
    customer_talk_share
FROM raw_calls JOIN halves USING (conversation)
WHERE customer_turns >= 2
