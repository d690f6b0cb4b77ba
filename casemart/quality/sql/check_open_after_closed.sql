SELECT case_id, open_datetime, closed_datetime
FROM raw_requests
WHERE closed_datetime < open_datetime
