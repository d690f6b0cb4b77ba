WITH ends AS (
    SELECT
        subject_name,
        date_sub('hour', open_datetime, least(closed_datetime, TIMESTAMP '2023-01-01')) // 24
            AS age_days,
        count(*) AS n,
        count(*) FILTER (closed_datetime <= TIMESTAMP '2023-01-01') AS closed_count
    FROM history_cases
    WHERE open_datetime < TIMESTAMP '2023-01-01'
        AND coalesce(closed_datetime >= open_datetime, true)
    GROUP BY ALL
),
risks AS (
    SELECT *, sum(n) OVER (PARTITION BY subject_name ORDER BY age_days DESC)::BIGINT AS at_risk
    FROM ends
)
SELECT
    subject_name, age_days, at_risk, closed_count, n - closed_count AS censored_count,
    product(1 - closed_count / at_risk) OVER (PARTITION BY subject_name ORDER BY age_days)
        AS still_open_share
FROM risks
