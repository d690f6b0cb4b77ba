SELECT geometry_x, geometry_y, neighborhood_id, coalesce(match_count, 0) AS match_count,
    count(*) AS row_count
FROM raw_requests LEFT JOIN located_points USING (geometry_x, geometry_y)
WHERE isfinite(geometry_x) AND isfinite(geometry_y)
GROUP BY ALL
