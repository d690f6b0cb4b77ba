WITH spans AS (
    SELECT subject_name, open_datetime::DATE AS opened, closed_datetime::DATE AS closed
    FROM history_cases
    WHERE open_datetime IS NOT NULL AND coalesce(closed_datetime >= open_datetime, true)
),
grid AS (
    SELECT subject_name,
        unnest((SELECT generate_series(min(opened), max(opened), INTERVAL 1 DAY) FROM spans))::DATE
            AS report_date
    FROM (SELECT DISTINCT subject_name FROM spans)
)
SELECT
    g.*,
    count(*) FILTER (opened = report_date) AS opened_count,
    count(*) FILTER (closed = report_date) AS closed_count,
    count(*) FILTER (opened <= report_date AND coalesce(closed > report_date, true)) AS backlog
FROM grid g JOIN spans s ON s.subject_name IS NOT DISTINCT FROM g.subject_name
GROUP BY ALL
