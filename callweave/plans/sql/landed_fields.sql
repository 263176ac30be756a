WITH files AS (
    SELECT file_name,
        [
            regexp_replace(record, '\r?\n$', '')
            FOR record IN regexp_extract_all(
                regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+\n?'
            )
            IF record <> E'\r\n'
        ] AS records
    FROM landing_files
    WHERE ends_with(file_name, '.csv')
), records AS (
    SELECT file_name, record_no,
        [
            nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
            FOR field IN regexp_extract_all(',' || record, ',(?:"[^"]*"|[^",])*')
        ] AS fields
    FROM (
        SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM files
    )
)
SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header FROM records
