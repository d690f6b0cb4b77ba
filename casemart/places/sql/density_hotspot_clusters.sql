WITH RECURSIVE places AS (
    SELECT coord_x, coord_y, count(*) AS row_count, rank() OVER (ORDER BY coord_x, coord_y) AS id
    FROM history
    WHERE has_place
    GROUP BY coord_x, coord_y
),
near AS (
    SELECT a.id, b.id AS other, sum(b.row_count) OVER (PARTITION BY a.id) >= 20 AS is_core
    FROM places a JOIN places b ON b.coord_x BETWEEN a.coord_x - 51 AND a.coord_x + 51
    WHERE sqrt((a.coord_x - b.coord_x) ** 2 + (a.coord_y - b.coord_y) ** 2) <= 50
),
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM near WHERE is_core AND other = id
    UNION ALL
    SELECT n.other, min(l.label)
    FROM labels l
    JOIN near n ON n.id = l.id AND n.is_core
    LEFT JOIN recurring.labels known ON known.id = n.other
    WHERE known.label IS NULL OR l.label < known.label
    GROUP BY n.other
)
SELECT p.coord_x, p.coord_y, p.row_count, n.is_core, c.coord_x AS cluster_x, c.coord_y AS cluster_y
FROM places p
JOIN near n ON n.id = p.id AND n.other = p.id
LEFT JOIN labels l ON l.id = p.id
LEFT JOIN places c ON c.id = l.label
