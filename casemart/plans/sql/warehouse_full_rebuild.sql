SELECT
    open_year, open_month, subject_name, reason_name, std_type AS type_name, std_title AS title,
    count(*) AS rec_count
FROM listed_history
WHERE NOT EXISTS (FROM raw_requests WHERE case_status NOT IN (0, 1))
GROUP BY ALL
