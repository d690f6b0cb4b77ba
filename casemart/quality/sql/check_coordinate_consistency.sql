WITH measured AS (
    SELECT
        *,
        [coord_x, coord_y, geometry_x, geometry_y] AS four,
        try(sqrt((coord_x - 6378137 * radians(geometry_x)) ** 2
            + (coord_y - 6378137 * asinh(tan(radians(geometry_y)))) ** 2)) AS apart
    FROM raw_requests
)
SELECT
    case_id, object_id,
    CASE
        WHEN list_count(four) = 0 THEN 'missing'
        WHEN len([v FOR v IN four IF isfinite(v)]) < 4 THEN 'incomplete'
        WHEN 0 IN (coord_x, coord_y, geometry_x, geometry_y) THEN 'zero'
        WHEN abs(geometry_x) > 180 OR abs(geometry_y) > 85 THEN 'out_of_range'
        WHEN apart > 1 THEN 'mismatch'
    END AS problem,
    if(problem = 'mismatch', apart, NULL) AS offset_m
FROM measured
WHERE problem IS NOT NULL
