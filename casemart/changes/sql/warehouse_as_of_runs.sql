WITH stored AS (
    FROM run_cases
    JOIN (SELECT DISTINCT run_date AS day FROM request_changes) ON run <= day
    QUALIFY run = max(run) OVER (PARTITION BY day, case_id)
)
SELECT
    day AS run_date, subject_name, count(*) AS case_count,
    count(*) FILTER (case_status = 1) AS open_count,
    count(*) FILTER (case_status = 0) AS closed_count
FROM stored
GROUP BY ALL
