SELECT audiofile, representative, customer_name FROM ${raw_call_fields}
