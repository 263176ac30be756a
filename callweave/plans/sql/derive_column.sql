SELECT audiofile, call_intent,
    len([m FOR m IN list_distinct(mentions) IF m LIKE 'CLM%'])::INT AS claims_spoken,
    len([m FOR m IN list_distinct(mentions) IF m LIKE 'POL%'])::INT AS policies_spoken
FROM ${raw_call_fields}
