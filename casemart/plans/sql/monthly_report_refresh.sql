WITH held AS (
    SELECT *, lead(run, 1, DATE '9999-12-31') OVER (PARTITION BY case_id ORDER BY run) AS until
    FROM run_cases
)
SELECT
    day AS run_date, open_year, open_month, subject_name, reason_name,
    std_type AS type_name, std_title AS title,
    count(*) FILTER (run < day) AS old_count, count(*) FILTER (day < until) AS new_count
FROM held
JOIN (SELECT DISTINCT run_date AS day FROM request_changes) ON day BETWEEN run AND until
GROUP BY ALL
HAVING old_count != new_count
