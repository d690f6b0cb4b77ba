WITH applied AS (FROM gated_cases WHERE run_date IS NOT NULL),
stored AS (
    FROM history ANTI JOIN applied USING (case_id)
    UNION ALL FROM applied
    UNION ALL FROM changes WHERE case_id IS NULL AND run NOT IN (FROM blocked_runs)
)
SELECT
    open_year,
    open_month,
    count(*) AS history_rows,
    count(DISTINCT (open_datetime, closed_datetime, last_update_datetime)) AS date_rows,
    count(*) FILTER (is_listed) AS fact_rows,
    count(DISTINCT (coord_x + 0, coord_y + 0, geometry_x + 0, geometry_y + 0)) FILTER (is_listed)
        AS place_count,
    count(DISTINCT (subject_name, reason_name, std_type, std_title)) FILTER (is_listed)
        AS report_rows
FROM stored
WHERE NOT EXISTS (FROM stored WHERE case_status NOT IN (0, 1))
GROUP BY ALL
