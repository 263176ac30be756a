SELECT audiofile, 2 * count(*) AS raw_rows, 3 * count(*) AS dialogue_rows,
    4 * count(*) AS enriched_rows
FROM ${accepted_records}
GROUP BY audiofile
