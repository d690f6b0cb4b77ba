WITH resolved AS (
    SELECT
        *,
        resolved_minutes > quantile_disc(resolved_minutes, 0.9) OVER (PARTITION BY std_type)
            AS is_late
    FROM history_cases
    WHERE std_type IS NOT NULL AND resolved_minutes IS NOT NULL
),
rated AS (SELECT *, avg(is_late::INT) OVER (PARTITION BY std_type) AS late_share FROM resolved)
SELECT
    neighborhood_id,
    count(*) AS resolved_count,
    count(*) FILTER (is_late) AS late_count,
    sum(late_share) AS expected_late,
    late_count / nullif(expected_late, 0) AS late_ratio
FROM rated JOIN located_points USING (geometry_x, geometry_y)
GROUP BY neighborhood_id
