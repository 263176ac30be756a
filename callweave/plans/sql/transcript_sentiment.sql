WITH texts AS (
    SELECT conversation, [lower(word) FOR word IN regexp_extract_all(conversation, '\pL+')] AS words
    FROM (SELECT DISTINCT conversation FROM calls WHERE conversation IS NOT NULL)
)
SELECT conversation,
    coalesce(sum(if(word_before IN ('not', 'no', 'never'), -valence, valence)), 0)::BIGINT
        AS valence_sum,
    valence_sum / sqrt(valence_sum * valence_sum + 15) AS call_sentiment
FROM (SELECT conversation, unnest(words) AS term, unnest([''] || words) AS word_before FROM texts)
LEFT JOIN sentiment_words USING (term)
GROUP BY conversation
