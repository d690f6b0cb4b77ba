WITH openings AS (
    SELECT *, date_trunc('month', open_datetime)::DATE AS m,
        open_year * 12 + open_month
            - dense_rank() OVER (PARTITION BY coord_x, coord_y, subject_name ORDER BY m) AS streak
    FROM history
    WHERE has_place AND case_id IS NOT NULL AND subject_name IS NOT NULL AND open_year IS NOT NULL
)
SELECT
    coord_x, coord_y, subject_name, min(m) AS first_month, max(m) AS last_month,
    count(DISTINCT m) AS month_count, count(DISTINCT case_id) AS case_count
FROM openings
GROUP BY coord_x, coord_y, subject_name, streak
HAVING month_count >= 3
