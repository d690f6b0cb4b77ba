WITH replayed AS (
    FROM delivered
    WHERE case_id IS NOT NULL AND coalesce(case_status IN (0, 1), true)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run DESC, precedence DESC) = 1
)
SELECT
    case_id,
    CASE WHEN g.run IS NULL THEN 'inserted' WHEN g.run = r.run THEN 'kept' ELSE 'replaced' END
        AS replay_action,
    r.run_date AS source_run_date, r.subject_name, r.std_type AS type_name, r.case_status,
    r.open_datetime, r.closed_datetime, r.last_update_datetime
FROM replayed r LEFT JOIN gated_cases g USING (case_id)
