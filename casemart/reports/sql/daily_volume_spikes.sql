WITH days AS (
    SELECT subject_name, std_type AS type_name, open_datetime::DATE AS open_date,
        count(*) AS rec_count
    FROM listed_history
    WHERE open_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, coalesce(sum(p.rec_count), 0)::BIGINT AS prior_count
FROM days d
LEFT JOIN days p ON p.subject_name = d.subject_name AND p.type_name = d.type_name
    AND d.open_date - p.open_date BETWEEN 1 AND 28
WHERE d.rec_count >= 3 AND d.open_date - (SELECT min(open_date) FROM days) >= 28
GROUP BY ALL
HAVING 28 * d.rec_count >= 3 * prior_count
