SELECT audiofile, resolved, promises, first_call_resolution FROM ${raw_call_fields}
