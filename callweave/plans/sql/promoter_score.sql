SELECT audiofile, checks_passed, resolved, timely, promoter_score FROM ${raw_call_fields}
