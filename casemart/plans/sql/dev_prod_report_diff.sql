WITH lists AS (
    SELECT *, 'prod' AS side FROM category_map
    UNION ALL
    SELECT *, 'dev' FROM category_edits
    UNION ALL
    SELECT *, 'dev' FROM category_map
    ANTI JOIN category_edits USING (subject_name, reason_name, type_name, title)
),
counts AS (
    SELECT
        year(open_datetime) AS open_year, month(open_datetime) AS open_month,
        subject_name, reason_name, std_type_name AS type_name, std_title AS title,
        count(*) FILTER (side = 'prod') AS prod_count, count(*) FILTER (side = 'dev') AS dev_count
    FROM raw_requests JOIN lists USING (subject_name, reason_name, type_name, title)
    GROUP BY ALL
)
SELECT *, CASE 0 WHEN prod_count THEN 'added' WHEN dev_count THEN 'removed' ELSE 'changed' END
    AS difference
FROM counts
WHERE prod_count != dev_count
