SELECT case_id, case_status, closed_datetime
FROM raw_requests
WHERE (case_status, closed_datetime IS NULL) IN ((0, true), (1, false))
