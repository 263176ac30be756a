SELECT audiofile, purpose_of_call FROM ${raw_call_fields}
