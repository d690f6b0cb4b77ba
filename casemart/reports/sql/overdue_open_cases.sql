WITH targets AS (
    SELECT std_type, list_sort(list(resolved_minutes))[(9 * count(*) + 9) // 10] AS target_minutes
    FROM history_cases
    WHERE resolved_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT
    case_id, std_type AS type_name,
    date_sub('minute', open_datetime, TIMESTAMP '2023-01-01') AS age_minutes, target_minutes,
    row_number() OVER (PARTITION BY std_type ORDER BY open_datetime, case_id) AS queue_position
FROM history_cases JOIN targets USING (std_type)
WHERE case_status = 1 AND closed_datetime IS NULL AND age_minutes > target_minutes
