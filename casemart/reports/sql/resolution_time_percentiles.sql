SELECT
    open_year, subject_name, std_type AS type_name, count(*) AS resolved_count,
    avg(resolved_minutes) AS mean_minutes,
    list_sort(list(resolved_minutes))[(count(*) + 1) // 2] AS p50_minutes,
    list_sort(list(resolved_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
    max(resolved_minutes) AS max_minutes
FROM history_cases
WHERE resolved_minutes IS NOT NULL
GROUP BY ALL
