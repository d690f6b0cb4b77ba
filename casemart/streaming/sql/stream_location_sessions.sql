WITH openings AS (
    SELECT *, open_datetime >= INTERVAL 24 HOUR
        + lag(open_datetime) OVER (PARTITION BY coord_x, coord_y ORDER BY open_datetime) AS starts
    FROM changes
    WHERE case_id IS NOT NULL AND open_datetime IS NOT NULL AND has_place
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY coord_x, coord_y ORDER BY open_datetime)
        AS session_no
    FROM openings
)
SELECT coord_x, coord_y, min(open_datetime) AS first_open, max(open_datetime) AS last_open,
    count(DISTINCT case_id) AS case_count
FROM numbered
GROUP BY coord_x, coord_y, session_no
HAVING case_count > 1
