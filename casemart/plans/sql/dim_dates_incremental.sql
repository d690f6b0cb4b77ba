SELECT
    case_id, open_year, open_datetime, closed_datetime, last_update_datetime,
    duration_minutes, duration_hours, duration_days
FROM (FROM merged_cases UNION ALL FROM delivered WHERE case_id IS NULL)
