WITH failing AS (
    SELECT batch, 'unique_case_id' AS check_name FROM delivered
    WHERE case_id IS NOT NULL GROUP BY batch, case_id HAVING count(*) > 1
    UNION ALL
    SELECT batch, 'not_null_case_id' FROM delivered WHERE case_id IS NULL
    UNION ALL
    SELECT batch, 'accepted_case_status' FROM delivered
    WHERE case_status NOT IN (0, 1) GROUP BY batch, case_status
    UNION ALL
    SELECT batch, 'status_closed_mismatch' FROM delivered
    WHERE case_status = (closed_datetime IS NOT NULL)::INT
    UNION ALL
    SELECT batch, 'open_after_closed' FROM delivered WHERE open_datetime > closed_datetime
    UNION ALL
    SELECT batch, 'new_category' FROM delivered
    WHERE NOT is_listed GROUP BY batch, subject_name, reason_name, type_name, title
),
suite AS (
    SELECT batch, unnest(['unique_case_id', 'not_null_case_id', 'accepted_case_status',
        'status_closed_mismatch', 'open_after_closed', 'new_category']) AS check_name
    FROM (SELECT batch FROM delivered UNION SELECT 'history')
),
counted AS (
    SELECT batch, check_name, if(check_name = 'accepted_case_status', 'error', 'warn') AS severity,
        count(failing.batch) AS failures
    FROM suite LEFT JOIN failing USING (batch, check_name)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome,
    bool_or(outcome = 'error') OVER (PARTITION BY batch) AS blocked
FROM counted
