WITH targets AS (
    SELECT std_type, open_year + 1 AS open_year,
        list_sort(list(resolved_minutes))[(9 * count(*) + 9) // 10] AS target_minutes
    FROM history_cases
    WHERE resolved_minutes IS NOT NULL
    GROUP BY ALL
)
SELECT
    std_type AS type_name, open_year, target_minutes, count(resolved_minutes) AS resolved_count,
    count(*) FILTER (resolved_minutes <= target_minutes) AS met_count,
    met_count / resolved_count AS met_share,
    count(*) FILTER (closed_datetime IS NULL) AS unclosed_count
FROM history_cases JOIN targets USING (std_type, open_year)
GROUP BY std_type, open_year, target_minutes
HAVING resolved_count > 0
