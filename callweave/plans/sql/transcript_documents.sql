SELECT *,
    json_object(
        'Representative', representative, 'Customer', customer_name,
        'ClaimNumber', claim_number, 'PolicyNumber', policy_number, 'CallIntent', call_intent,
        'CallToAction', call_to_action, 'Issue', issue, 'Resolution', resolution,
        'NextSteps', next_steps, 'ModeofUpdate', mode_of_update,
        'PurposeOfCall', purpose_of_call, 'ResponseMode', response_mode,
        'FirstCallResolution', first_call_resolution, 'CallQuality', call_quality,
        'Net Promoter Score', promoter_score
    )::VARCHAR AS call_details
FROM ${transcript_fields}
