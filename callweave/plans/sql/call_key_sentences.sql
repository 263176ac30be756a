SELECT audiofile, call_to_action, issue, resolution, next_steps FROM ${raw_call_fields}
