-- open columns: date_id
SELECT DISTINCT
    open_datetime, closed_datetime, last_update_datetime,
    duration_minutes, duration_hours, duration_days
FROM history
