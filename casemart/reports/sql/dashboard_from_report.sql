WITH panels AS (
    SELECT
        MAP {15: 'total', 7: 'subject', 3: 'type', 12: 'month', 4: 'subject_month', 2: 'season'}
            [grouping(subject_name, std_type, open_year, open_month)::INTEGER] AS panel,
        subject_name, std_type AS type_name, open_year, open_month,
        count(*) AS rec_count,
        count(DISTINCT subject_name) AS subject_count,
        count(DISTINCT std_type) AS type_count
    FROM gated_cases
    GROUP BY GROUPING SETS (
        (), (subject_name), (subject_name, std_type), (open_year, open_month),
        (subject_name, open_year, open_month), (subject_name, std_type, open_month)
    )
    HAVING count(*) > 0
)
SELECT
    *,
    rec_count / sum(rec_count) OVER peers AS volume_share,
    rank() OVER (peers ORDER BY rec_count DESC) AS volume_rank
FROM panels
WINDOW peers AS (PARTITION BY panel, if(panel = 'season', [subject_name, type_name], NULL))
