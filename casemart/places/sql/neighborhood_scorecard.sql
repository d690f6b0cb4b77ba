WITH located AS (
    SELECT *, count(subject_name) OVER (PARTITION BY neighborhood_id, subject_name) AS alike
    FROM history_cases JOIN located_points USING (geometry_x, geometry_y)
)
SELECT
    neighborhood_id, count(case_id) AS case_count, count(*) FILTER (case_status = 1) AS open_count,
    if(population > 0, 1000 * case_count / population, NULL) AS cases_per_1000,
    avg(resolved_minutes) AS mean_minutes,
    first(subject_name ORDER BY alike DESC, subject_name) AS top_subject
FROM neighborhoods LEFT JOIN located USING (neighborhood_id)
GROUP BY neighborhood_id, population
