SELECT file_name, outcome, count(*) AS records FROM ${landed_records} GROUP BY ALL
