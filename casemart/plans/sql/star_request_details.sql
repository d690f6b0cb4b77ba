SELECT
    case_id, object_id, subject_name, reason_name, std_type AS type_name, std_title AS title,
    source, case_status, open_datetime, closed_datetime, last_update_datetime,
    duration_minutes, duration_hours, duration_days, coord_x, coord_y, geometry_x, geometry_y
FROM listed_history
