SELECT reply_id, member.key AS json_key, member.value AS json_value,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(member.type), 'varchar', 'string')
    END AS value_kind
FROM (FROM ${parse_model_json} WHERE json_kind = 'object'), json_each(call_details) AS member
