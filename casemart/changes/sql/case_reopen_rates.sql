WITH edits AS (
    FROM delivered
    WHERE case_id IS NOT NULL AND last_update_datetime IS NOT NULL AND case_status IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY case_id, last_update_datetime ORDER BY precedence DESC
    ) = 1
),
closings AS (
    SELECT
        *,
        min(last_update_datetime) FILTER (case_status = 1)
            OVER (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS reopened_at
    FROM edits
    WINDOW timeline AS (PARTITION BY case_id ORDER BY last_update_datetime)
    QUALIFY case_status = 0 AND lag(case_status, 1, 1) OVER timeline = 1
)
SELECT
    subject_name,
    std_type AS type_name,
    count(*) AS closed_count,
    count(reopened_at) AS reopened_count,
    reopened_count / closed_count AS reopen_rate,
    avg(date_sub('minute', last_update_datetime, reopened_at)) AS mean_minutes_to_reopen
FROM closings
GROUP BY subject_name, std_type
