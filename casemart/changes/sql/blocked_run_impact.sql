WITH kept AS (
    FROM run_cases
    WHERE run NOT IN (SELECT run FROM delivered WHERE case_status NOT IN (0, 1))
    QUALIFY run = max(run) OVER (PARTITION BY case_id)
)
SELECT
    due.case_id,
    due.run_date AS blocked_run_date,
    if(kept.run IS NULL, 'missing', 'outdated') AS impact,
    if(kept.run IS NULL, NULL, concat_ws(',',
        if(due.object_id IS DISTINCT FROM kept.object_id, 'object_id', NULL),
        if(due.subject_name IS DISTINCT FROM kept.subject_name, 'subject_name', NULL),
        if(due.reason_name IS DISTINCT FROM kept.reason_name, 'reason_name', NULL),
        if(due.type_name IS DISTINCT FROM kept.type_name, 'type_name', NULL),
        if(due.title IS DISTINCT FROM kept.title, 'title', NULL),
        if(due.open_datetime IS DISTINCT FROM kept.open_datetime, 'open_datetime', NULL),
        if(due.case_status IS DISTINCT FROM kept.case_status, 'case_status', NULL),
        if(due.closed_datetime IS DISTINCT FROM kept.closed_datetime, 'closed_datetime', NULL),
        if(due.coord_x IS DISTINCT FROM kept.coord_x, 'coord_x', NULL),
        if(due.coord_y IS DISTINCT FROM kept.coord_y, 'coord_y', NULL),
        if(due.last_update_datetime IS DISTINCT FROM kept.last_update_datetime,
            'last_update_datetime', NULL),
        if(due.geometry_x IS DISTINCT FROM kept.geometry_x, 'geometry_x', NULL),
        if(due.geometry_y IS DISTINCT FROM kept.geometry_y, 'geometry_y', NULL)
    )) AS stale_columns
FROM merged_cases due LEFT JOIN kept USING (case_id)
WHERE stale_columns IS DISTINCT FROM ''
