SELECT
    case_id, object_id, subject_name, reason_name, std_type AS type_name, std_title AS title,
    case_status, open_datetime, closed_datetime, last_update_datetime, duration_minutes,
    coord_x, coord_y
FROM gated_cases
