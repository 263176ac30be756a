-- DuckDB's parser is lenient, so trailing commas, NaN and repeated keys are ruled out by hand.
WITH replies AS (
    SELECT DISTINCT reply_id, reply,
        regexp_replace(reply, '"(?:[^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton
    FROM model_replies
    WHERE task_name = 'details'
), well_formed AS MATERIALIZED (
    SELECT reply_id, reply
    FROM replies
    WHERE json_valid(reply) AND NOT regexp_matches(skeleton, ',\s*[\]}]|[^-+.,:eE\d\s\[\]{}]')
), repeating AS (
    SELECT reply_id
    FROM well_formed, json_tree(reply) AS node
    WHERE len(json_keys(node.value)) > len(list_distinct(json_keys(node.value)))
), parsed AS (
    SELECT reply_id, reply AS call_details FROM well_formed ANTI JOIN repeating USING (reply_id)
)
SELECT reply_id,
    CASE
        WHEN json_type(call_details) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type(call_details)), 'varchar', 'string')
    END AS json_kind,
    if(json_kind = 'object', len(json_keys(call_details)), NULL)::INT AS key_count,
    call_details
FROM replies LEFT JOIN parsed USING (reply_id)
