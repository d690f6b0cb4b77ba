WITH counts AS (
    SELECT subject_name, open_year * 12 + open_month - 1 AS m, count(*) AS n
    FROM listed_history
    WHERE open_year IS NOT NULL
    GROUP BY m, ROLLUP (subject_name)
),
grid AS (
    SELECT DISTINCT subject_name, unnest((SELECT range(min(m), max(m) + 1) FROM counts)) AS m
    FROM counts
)
SELECT
    m // 12 AS open_year, m % 12 + 1 AS open_month, subject_name, coalesce(n, 0) AS rec_count,
    sum(rec_count) OVER (PARTITION BY subject_name, open_year ORDER BY m)::BIGINT AS year_to_date,
    lag(rec_count, 12) OVER (PARTITION BY subject_name ORDER BY m) AS prior_year_count,
    (rec_count - prior_year_count) / nullif(prior_year_count, 0) AS yearly_change
FROM (
    SELECT g.*, n
    FROM grid g
    LEFT JOIN counts c ON c.m = g.m AND c.subject_name IS NOT DISTINCT FROM g.subject_name
)
