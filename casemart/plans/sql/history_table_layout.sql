SELECT
    open_year, count(*) AS row_count, count(DISTINCT case_id) AS case_count,
    min(case_id) AS min_case_id, max(case_id) AS max_case_id,
    min(open_datetime) AS first_open, max(open_datetime) AS last_open
FROM history
GROUP BY ALL
