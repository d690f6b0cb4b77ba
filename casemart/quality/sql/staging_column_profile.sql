WITH printed AS (
    SELECT year(open_datetime) AS open_year, COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(coord_x = 0, 0, coord_x) AS coord_x, if(geometry_x = 0, 0, geometry_x) AS geometry_x,
            if(coord_y = 0, 0, coord_y) AS coord_y, if(geometry_y = 0, 0, geometry_y) AS geometry_y
        )
        FROM raw_requests
    )
),
cells AS (
    SELECT *, count(cell) OVER (PARTITION BY open_year, column_name, cell) AS alike
    FROM printed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE open_year)))
)
SELECT
    open_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(alike) AS top_count,
    count(*) FILTER (
        cell IN ('', 'None', 'nan')
        AND column_name IN ('subject_name', 'reason_name', 'type_name', 'title')
    ) AS placeholder_count
FROM cells
GROUP BY ALL
