SELECT
    case_id, object_id, subject_name, reason_name, type_name, title, open_datetime, case_status,
    closed_datetime, coord_x, coord_y, last_update_datetime, geometry_x, geometry_y
FROM newest_cases
