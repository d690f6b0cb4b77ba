FROM raw_requests WHERE case_id IS NULL
