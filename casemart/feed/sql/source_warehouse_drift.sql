SELECT
    pull_id, result_offset, feature_index, r.case_id,
    CASE
        WHEN c.case_id IS NULL THEN 'not_stored'
        WHEN (r.case_status, r.closed_datetime) IS DISTINCT FROM (c.case_status, c.closed_datetime)
            THEN 'status'
        WHEN (r.subject_name, r.reason_name, r.type_name, r.title)
            IS DISTINCT FROM (c.subject_name, c.reason_name, c.type_name, c.title) THEN 'category'
    END AS drift
FROM page_records r LEFT JOIN merged_cases c ON c.case_id = r.case_id
WHERE r.case_id IS NOT NULL
    AND coalesce(greatest(r.open_datetime, r.last_update_datetime) <= cutoff, true)
    AND drift IS NOT NULL
