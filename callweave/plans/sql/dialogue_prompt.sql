SELECT audiofile, tagged_text, oneshot_prompt AS prompt FROM ${partition_table_function}
