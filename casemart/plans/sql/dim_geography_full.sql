-- open columns: geography_id
SELECT DISTINCT coord_x, coord_y, geometry_x, geometry_y FROM raw_requests
