SELECT conversation,
    concat_ws(
        E'\n', 'Representative: ' || own_name, 'Customer: ' || other_name, '',
        string_agg(
            split_part(if(speaker_role = 'customer', other_name, own_name), ' ', 1)
                || ': ' || utterance,
            E'\n' ORDER BY turn_no
        )
    ) AS dialogue
FROM ${transcript_turns}
JOIN (
    SELECT conversation, coalesce(representative, 'Representative') AS own_name,
        coalesce(customer_name, 'Customer') AS other_name
    FROM ${transcript_fields}
) USING (conversation)
GROUP BY conversation, own_name, other_name
