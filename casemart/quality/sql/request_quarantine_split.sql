SELECT
    run_date, case_id, object_id, last_update_datetime,
    concat_ws(',',
        if(case_id IS NULL, 'null_case_id', NULL),
        if(count(case_id) OVER (PARTITION BY run_date, case_id) > 1, 'duplicate_case_id', NULL),
        if(case_status NOT IN (0, 1), 'bad_status', NULL),
        if(case_status = (closed_datetime IS NOT NULL)::INT, 'status_mismatch', NULL),
        if(open_datetime > closed_datetime, 'open_after_closed', NULL),
        if(is_listed, NULL, 'new_category')
    ) AS reasons
FROM changes
QUALIFY reasons != ''
