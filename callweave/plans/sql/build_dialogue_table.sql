SELECT calls.* EXCLUDE (partition_rows, tagged_text), reply AS extracted_info
FROM ${partition_table_function} AS calls
LEFT JOIN ${newest_replies} AS answers
    ON answers.audiofile = calls.audiofile AND task_name = 'dialogue' AND conversation IS NOT NULL
