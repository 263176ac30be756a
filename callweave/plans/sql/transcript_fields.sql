-- Cues are sought in "spaced" text: lower case, with # on both sides of everything but a letter
-- or digit. So '#can# #you#' finds "can you" where no letter or digit touches it.
WITH turns AS ${transcript_turns},
sentences AS (
    SELECT *,
        '#' || regexp_replace(
            lower(replace(sentence, '’', '''')), '([^\pL\p{Nd}])', '#\1#', 'g'
        ) || '#' AS spaced,
        speaker_role = 'representative' AS own,
        own AND regexp_matches(
            spaced, '#((i|we|you)# #will|(i|we)#''#ll|you# #can# #expect)#'
        ) AS promise,
        turn_no = max(turn_no) OVER (PARTITION BY conversation, speaker_role) AS in_last_turn
    FROM (
        SELECT conversation, turn_no, speaker_role, unnest(parts) AS sentence,
            [turn_no, generate_subscripts(parts, 1)] AS place
        FROM (
            SELECT *,
                string_split(regexp_replace(utterance, '([.!?]) +', '\1' || chr(10), 'g'), chr(10))
                    AS parts
            FROM turns
        )
    )
), cued AS (
    SELECT conversation,
        first(sentence ORDER BY place)
            FILTER (own AND regexp_matches(spaced, '#(can# #you|could# #you|please)#'))
            AS call_to_action,
        first(sentence ORDER BY place) FILTER (
            NOT own AND regexp_matches(spaced, '#(problem|issue|dispute|accident|not# #received)#')
        ) AS issue,
        first(sentence ORDER BY place) FILTER (
            own AND regexp_matches(spaced, '#(resolved|resolution|approved|review|investigate)#')
        ) AS resolution,
        first(sentence ORDER BY place)
            FILTER (NOT own AND regexp_matches(spaced, '#calling# #(to|about|regarding)#'))
            AS purpose_sentence,
        string_agg(sentence, ' ' ORDER BY place) FILTER (promise) AS next_steps,
        count(*) FILTER (promise) AS promise_count,
        string_agg(spaced, '|' ORDER BY place) FILTER (promise) AS promised,
        string_agg(spaced, '|') FILTER (own) AS said,
        string_agg(spaced, '|') FILTER (own AND in_last_turn) AS said_last,
        string_agg(spaced, '|') FILTER (NOT own) AS heard
    FROM sentences
    GROUP BY conversation
), introduced AS (
    SELECT conversation,
        arg_min(own_name, turn_no) FILTER (speaker_role = 'representative') AS own_name,
        arg_min(full_name, turn_no) FILTER (speaker_role = 'customer') AS full_name,
        min(greeted) FILTER (turn_no = 1) AS greeted
    FROM (
        SELECT *,
            nullif(regexp_extract(
                utterance, '(?:^|[^\pL\p{Nd}])(?i:my name is|this is) (\p{Lu}[\pL''-]*)', 1
            ), '') AS own_name,
            nullif(regexp_extract(
                utterance,
                '(?:^|[^\pL\p{Nd}])(?i:my name is) (\p{Lu}[\pL''-]*(?: \p{Lu}[\pL''-]*)?)', 1
            ), '') AS full_name,
            nullif(regexp_extract(utterance, '^(?i:hi|hello) (\p{Lu}[\pL''-]*)', 1), '') AS greeted
        FROM turns
    )
    GROUP BY conversation
), findings AS (
    SELECT conversation, call_to_action, issue, resolution, next_steps,
        coalesce(nullif(trim(if(has_header, lines[1][16:], ''), E' \t\r'), ''), own_name)
            AS representative,
        coalesce(nullif(trim(if(has_header, lines[2][10:], ''), E' \t\r'), ''), full_name, greeted)
            AS customer_name,
        regexp_extract_all(conversation, '\b(?:CLM|POL)[0-9]+\b') AS mentions,
        coalesce([m FOR m IN mentions IF m LIKE 'CLM%'][1], 'NotFound') AS claim_number,
        coalesce([m FOR m IN mentions IF m LIKE 'POL%'][1], 'NotFound') AS policy_number,
        '#' || regexp_replace(lower(conversation), '([^\pL\p{Nd}])', '#\1#', 'g') || '#' AS spaced,
        CASE
            WHEN spaced LIKE '%#dispute#%' THEN 'Claim Dispute'
            WHEN spaced LIKE '%#status#%' THEN 'Claim Status'
            WHEN regexp_matches(spaced, '#(file# #a# #claim|collision|accident)#') THEN 'File Claim'
            WHEN regexp_matches(spaced, '#(renew|renewal)#') THEN 'Policy Renewal'
            ELSE 'General Inquiry'
        END AS call_intent,
        [
            CASE
                WHEN text LIKE '%#email#%' THEN 'Email'
                WHEN regexp_matches(text, '#(text# #message|sms)#') THEN 'SMS'
                WHEN regexp_matches(text, '#(call# #you|phone)#') THEN 'Phone'
                WHEN text LIKE '%#letter#%' THEN 'Mail'
            END
            FOR text IN [promised, heard]
        ] AS channels,
        channels[1] AS mode_of_update,
        coalesce(channels[2], 'Phone') AS response_mode,
        rtrim(regexp_extract(
            purpose_sentence,
            '(?i)(?:^|[^\pL\p{Nd}])calling ((?:to|about|regarding)(?:$|[^\pL\p{Nd}].*))', 1
        ), '.!?') AS purpose_of_call,
        regexp_extract(promised, '#within# #([0-9]{1,3})# #(hour|day)s?#', ['amount', 'unit'])
            AS deadline,
        try_cast(deadline['amount'] AS INT) * if(deadline['unit'] = 'day', 24, 1) AS promised_hours,
        coalesce(promise_count, 0)::INT AS promises,
        regexp_matches(said, '#(is|been)# #(resolved|approved|fixed)#') IS TRUE AS resolved,
        resolved OR (promised LIKE '%#within#%') IS TRUE AS timely,
        representative IS NOT NULL AS gave_name,
        regexp_matches(said, '#(policy|claim)# #number#') IS TRUE AS asked_number,
        regexp_matches(said, '#(understand|sorry|appreciate)#') IS TRUE AS showed_care,
        regexp_matches(said_last, '#(good# #day|feel# #free|anything# #else)#') IS TRUE
            AS closed_well
    FROM ${transcript_lines}
    LEFT JOIN cued USING (conversation)
    LEFT JOIN introduced USING (conversation)
)
SELECT *,
    gave_name::INT + asked_number::INT + showed_care::INT + closed_well::INT AS checks_passed,
    CASE checks_passed WHEN 4 THEN 'Good' WHEN 3 THEN 'Average' ELSE 'Poor' END AS call_quality,
    greatest(1, least(99, 50 + 40 * resolved::INT - 20 * promises)) / 100 AS first_call_resolution,
    10 + 10 * checks_passed + 30 * resolved::INT + 20 * timely::INT AS promoter_score
FROM findings
