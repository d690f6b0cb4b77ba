SELECT batch, case_status, count(*) AS row_count, min(case_id) AS min_case_id
FROM delivered
WHERE case_status NOT IN (0, 1)
GROUP BY ALL
