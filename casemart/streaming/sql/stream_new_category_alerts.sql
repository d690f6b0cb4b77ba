SELECT
    subject_name, reason_name, type_name, title,
    min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    count(*) AS row_count, min(case_id) AS min_case_id
FROM delivered
WHERE NOT is_listed
GROUP BY ALL
HAVING bool_and(run_date IS NOT NULL)
