WITH openings AS (
    SELECT DISTINCT case_id, open_datetime, subject_name, unnest(range(7))::INT AS days_back
    FROM request_changes
    WHERE case_id IS NOT NULL AND open_datetime IS NOT NULL
)
SELECT
    (open_datetime::DATE - days_back)::TIMESTAMP AS window_start,
    (open_datetime::DATE - days_back + 7)::TIMESTAMP AS window_end,
    subject_name, count(*) AS opened_count
FROM openings
GROUP BY ALL
