SELECT
    open_year, open_month, subject_name, reason_name, std_type AS type_name, std_title AS title,
    count(*) AS rec_count
FROM gated_cases
GROUP BY ALL
