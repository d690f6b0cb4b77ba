WITH staged AS (FROM raw_requests WHERE case_id IS NOT NULL),
sizes AS (
    SELECT unnest(['fact_requests', 'dim_dates']) AS table_name, count(*) AS row_count
    FROM history_cases
    UNION ALL
    SELECT 'dim_geography', count(DISTINCT (coord_x, coord_y, geometry_x, geometry_y)) FROM staged
    UNION ALL
    SELECT 'dim_categories', count(DISTINCT (subject_name, reason_name, type_name, title))
    FROM (FROM staged UNION ALL BY NAME FROM category_map)
    UNION ALL
    SELECT 'monthly_report',
        count(DISTINCT (open_year, open_month, subject_name, reason_name, std_type, std_title))
    FROM history_cases
)
SELECT unnest(['quiet', 'replay']) AS rerun, table_name, row_count, 0::BIGINT AS rows_changed
FROM sizes
