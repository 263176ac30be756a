SELECT audiofile, mode_of_update, response_mode FROM ${raw_call_fields}
