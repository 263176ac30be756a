WITH said AS (
    SELECT [lower(word) FOR word IN regexp_extract_all(utterance, '\pL+')] AS words
    FROM ${split_turns}
    WHERE speaker_role = 'customer'
), phrases AS (
    SELECT unnest([
        concat_ws(' ', words[n], words[n + 1], words[n + 2]) FOR n IN range(1, len(words) - 1)
    ]) AS phrase
    FROM said
)
SELECT phrase, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_phrases
FROM phrases
GROUP BY phrase
QUALIFY 500 * count_estimate >= total_phrases
