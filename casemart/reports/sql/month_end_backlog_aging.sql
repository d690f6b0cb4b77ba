WITH moments AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(open_datetime)), TIMESTAMP '2023-01-01', INTERVAL 1 MONTH
    )) AS moment
    FROM history_cases
)
SELECT
    subject_name,
    moment::DATE - 1 AS month_end,
    list_max([d FOR d IN [0, 7, 30, 90, 365] IF open_datetime + to_days(d) < moment])::BIGINT
        AS older_than_days,
    count(*) AS open_count
FROM history_cases
JOIN moments ON open_datetime < moment AND coalesce(closed_datetime >= moment, true)
GROUP BY ALL
