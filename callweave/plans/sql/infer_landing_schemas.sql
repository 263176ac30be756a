WITH cells AS (
    SELECT file_name, column_no::INT AS column_no, header[column_no] AS column_name,
        if(record_no > 1 AND len(fields) = len(header), fields[column_no], NULL) AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM ${landed_fields})
)
SELECT file_name, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'decimal'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001')
            AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS value_count,
    (
        lower(column_name)
            = ['datetime', 'audiofile', 'conversation', 'presigned_url_path', 'duration'][column_no]
    ) IS TRUE AS name_expected
FROM cells
GROUP BY file_name, column_no, column_name
