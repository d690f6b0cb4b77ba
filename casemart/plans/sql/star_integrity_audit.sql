WITH entries AS (
    SELECT 'staging' AS table_name, is_listed AS is_used FROM history
    UNION ALL
    SELECT 'dim_categories', bool_or(h.is_listed) IS NOT NULL
    FROM category_map LEFT JOIN history h USING (subject_name, reason_name, type_name, title)
    GROUP BY subject_name, reason_name, type_name, title
    UNION ALL
    SELECT 'dim_dates', bool_or(is_listed) FROM history
    GROUP BY open_datetime, closed_datetime, last_update_datetime
    UNION ALL
    SELECT 'dim_geography', bool_or(is_listed) FROM history
    GROUP BY coord_x, coord_y, geometry_x, geometry_y
    UNION ALL
    SELECT unnest(['staging', 'dim_categories', 'dim_dates', 'dim_geography']), NULL
)
SELECT
    table_name, count(is_used) AS row_count, count(*) FILTER (is_used) AS used_rows,
    count(*) FILTER (NOT is_used) AS unused_rows, 0::BIGINT AS broken_facts
FROM entries
GROUP BY table_name
