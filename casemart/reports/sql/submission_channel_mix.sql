SELECT
    open_year, subject_name, std_type AS type_name, source, count(*) AS rec_count,
    count(*) / sum(count(*)) OVER (PARTITION BY open_year, subject_name, std_type) AS channel_share
FROM listed_history
GROUP BY open_year, subject_name, std_type, source
