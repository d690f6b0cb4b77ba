WITH periods AS (SELECT *, unnest(['all', open_year::VARCHAR]) AS period FROM listed_history),
counts AS (
    SELECT period, if(std_type IS NULL, 'subject', 'type') AS category_level, subject_name,
        std_type AS type_name, count(*) AS rec_count
    FROM periods
    WHERE period IS NOT NULL
    GROUP BY period, subject_name, ROLLUP (std_type)
)
SELECT
    period, category_level,
    row_number() OVER (
        PARTITION BY period, category_level ORDER BY rec_count DESC, subject_name, type_name
    ) AS volume_rank,
    subject_name, type_name, rec_count
FROM counts
QUALIFY volume_rank <= if(category_level = 'subject', 1, 2)
