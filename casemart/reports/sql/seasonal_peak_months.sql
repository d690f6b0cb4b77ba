WITH counts AS (
    SELECT subject_name, reason_name, std_type AS type_name, m AS open_month,
        count(*) FILTER (h.open_month = m) AS rec_count
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM listed_history WHERE open_month IS NOT NULL) h
    GROUP BY ALL
)
SELECT *, rec_count / sum(rec_count) OVER category AS month_share,
    rank() OVER (category ORDER BY rec_count DESC) AS month_rank
FROM counts
WINDOW category AS (PARTITION BY subject_name, reason_name, type_name)
