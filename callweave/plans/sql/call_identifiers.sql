SELECT audiofile, claim_number, policy_number FROM ${raw_call_fields}
