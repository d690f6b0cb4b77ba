WITH compared AS (
    SELECT
        n.run_date, n.case_id, o.case_id IS NULL AS is_new,
        list_where(
            ['object_id', 'subject_name', 'reason_name', 'type_name', 'title', 'open_datetime',
                'case_status', 'closed_datetime', 'coord_x', 'coord_y', 'last_update_datetime',
                'geometry_x', 'geometry_y'],
            [n.object_id IS DISTINCT FROM o.object_id,
                n.subject_name IS DISTINCT FROM o.subject_name,
                n.reason_name IS DISTINCT FROM o.reason_name,
                n.type_name IS DISTINCT FROM o.type_name,
                n.title IS DISTINCT FROM o.title,
                n.open_datetime IS DISTINCT FROM o.open_datetime,
                n.case_status IS DISTINCT FROM o.case_status,
                n.closed_datetime IS DISTINCT FROM o.closed_datetime,
                n.coord_x IS DISTINCT FROM o.coord_x,
                n.coord_y IS DISTINCT FROM o.coord_y,
                n.last_update_datetime IS DISTINCT FROM o.last_update_datetime,
                n.geometry_x IS DISTINCT FROM o.geometry_x,
                n.geometry_y IS DISTINCT FROM o.geometry_y]
        ) AS differing,
        o.case_status AS old_status, n.case_status AS new_status
    FROM run_cases n ASOF LEFT JOIN run_cases o ON n.case_id = o.case_id AND n.run > o.run
    WHERE n.run_date IS NOT NULL
)
SELECT
    run_date, case_id,
    CASE WHEN is_new THEN 'insert' WHEN differing = [] THEN 'unchanged' ELSE 'update' END
        AS merge_action,
    if(merge_action = 'update', array_to_string(differing, ','), NULL) AS changed_columns,
    old_status, new_status
FROM compared
