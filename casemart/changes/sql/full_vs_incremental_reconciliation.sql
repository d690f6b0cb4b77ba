SELECT
    case_id, m.run_date AS merged_run_date,
    m.last_update_datetime AS merged_update, r.last_update_datetime AS rebuilt_update,
    concat_ws(',',
        if(m.object_id IS DISTINCT FROM r.object_id, 'object_id', NULL),
        if(m.subject_name IS DISTINCT FROM r.subject_name, 'subject_name', NULL),
        if(m.reason_name IS DISTINCT FROM r.reason_name, 'reason_name', NULL),
        if(m.type_name IS DISTINCT FROM r.type_name, 'type_name', NULL),
        if(m.title IS DISTINCT FROM r.title, 'title', NULL),
        if(m.open_datetime IS DISTINCT FROM r.open_datetime, 'open_datetime', NULL),
        if(m.case_status IS DISTINCT FROM r.case_status, 'case_status', NULL),
        if(m.closed_datetime IS DISTINCT FROM r.closed_datetime, 'closed_datetime', NULL),
        if(m.coord_x IS DISTINCT FROM r.coord_x, 'coord_x', NULL),
        if(m.coord_y IS DISTINCT FROM r.coord_y, 'coord_y', NULL),
        if(merged_update IS DISTINCT FROM rebuilt_update, 'last_update_datetime', NULL),
        if(m.geometry_x IS DISTINCT FROM r.geometry_x, 'geometry_x', NULL),
        if(m.geometry_y IS DISTINCT FROM r.geometry_y, 'geometry_y', NULL)
    ) AS differing_columns
FROM merged_cases m JOIN newest_cases r USING (case_id)
WHERE m.precedence != r.precedence
