SELECT c.case_id, std_type AS type_name, n.case_id AS next_case_id,
    date_sub('minute', c.closed_datetime, n.open_datetime) AS gap_minutes
FROM comparable_cases c JOIN comparable_cases n USING (std_type, coord_x, coord_y)
WHERE c.resolved_minutes IS NOT NULL
    AND n.open_datetime > c.closed_datetime
    AND n.open_datetime <= c.closed_datetime + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY c.case_id ORDER BY n.open_datetime, n.case_id) = 1
