WITH last_reviews AS (
    FROM call_reviews QUALIFY review_id = max(review_id) OVER (PARTITION BY audiofile)
), compared AS (
    SELECT model_name, unnest(['intent', 'quality', 'resolved']) AS field_name,
        unnest([call_intent, call_quality, (first_call_resolution >= 0.5)::VARCHAR]) AS by_model,
        unnest([intent_label, quality_label, resolved_label::VARCHAR]) AS by_person
    FROM ${typed_call_details}
    JOIN last_reviews USING (audiofile)
    JOIN (SELECT DISTINCT reply_id, model_name FROM model_replies) USING (reply_id)
), counted AS (
    SELECT model_name, field_name, count(*) AS pairs,
        count(*) FILTER (by_model = by_person) AS agreed,
        histogram(by_model) AS model_counts, histogram(by_person) AS person_counts
    FROM compared
    WHERE by_model IS NOT NULL AND by_person IS NOT NULL
    GROUP BY model_name, field_name
)
SELECT model_name, field_name, pairs, agreed,
    round((agreed / pairs - chance) / nullif(1 - chance, 0), 9) AS kappa
FROM (
    SELECT *,
        list_sum([
            model_counts[value] * coalesce(person_counts[value], 0)
            FOR value IN map_keys(model_counts)
        ]) / (pairs * pairs) AS chance
    FROM counted
)
