WITH withdrawn AS (
    SELECT DISTINCT run FROM changes WHERE run NOT IN (FROM blocked_runs)
    ORDER BY run DESC LIMIT 1 OFFSET 1
),
remaining AS (
    FROM run_cases
    WHERE run NOT IN (FROM blocked_runs) AND run NOT IN (FROM withdrawn)
    QUALIFY run = max(run) OVER (PARTITION BY case_id)
)
SELECT
    case_id,
    CASE WHEN r.run > w.run THEN 'kept' WHEN r.run < w.run THEN 'restored' ELSE 'removed' END
        AS rollback_action,
    r.run_date AS source_run_date, r.subject_name, r.std_type AS type_name, r.case_status,
    r.open_datetime, r.closed_datetime, r.last_update_datetime
FROM run_cases w LEFT JOIN remaining r USING (case_id)
WHERE w.run IN (FROM withdrawn)
