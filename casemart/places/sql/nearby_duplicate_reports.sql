SELECT case_id, other_id AS first_case_id, distance,
    date_sub('second', other_open, open_datetime) AS gap_seconds
FROM near_cases
WHERE (other_open, other_id) < (open_datetime, case_id)
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY other_open, other_id) = 1
