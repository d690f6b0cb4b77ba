WITH placed AS (
    SELECT floor(coord_x / 250)::BIGINT AS cell_x, floor(coord_y / 250)::BIGINT AS cell_y,
        subject_name, count(subject_name) OVER (PARTITION BY cell_x, cell_y, subject_name) AS alike
    FROM history
    WHERE has_place
),
cells AS (
    SELECT cell_x, cell_y, count(*) AS rec_count,
        first(subject_name ORDER BY alike DESC, subject_name) AS top_subject
    FROM placed
    GROUP BY ALL
)
SELECT
    c.cell_x, c.cell_y, c.rec_count, sum(n.rec_count)::BIGINT AS block_count,
    count(*) FILTER (n.rec_count >= c.rec_count) = 1 AS is_peak, c.top_subject
FROM cells c
JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
    AND n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
GROUP BY ALL
