SELECT audiofile, call_details, representative, customer_name, claim_number, policy_number,
    call_intent, call_to_action, issue, resolution, next_steps, mode_of_update, purpose_of_call,
    response_mode, first_call_resolution, call_quality, promoter_score
FROM ${raw_call_fields}
