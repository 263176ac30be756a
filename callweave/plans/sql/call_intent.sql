SELECT audiofile, call_intent FROM ${raw_call_fields}
