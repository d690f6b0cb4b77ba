SELECT case_id, count(*) AS row_count, count(DISTINCT precedence) AS version_count
FROM history
WHERE case_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
