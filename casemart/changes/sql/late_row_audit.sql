WITH marked AS (
    SELECT
        *,
        run > min(run) OVER (PARTITION BY case_id, precedence) AS is_repeat,
        EXISTS (
            FROM request_changes e
            WHERE e.case_id = c.case_id AND e.run_date < c.run_date
                AND e.last_update_datetime > c.last_update_datetime
        ) AS is_stale
    FROM changes c
)
SELECT
    run_date, feed_year, count(*) AS row_count, count(*) FILTER (is_repeat) AS redelivered_rows,
    count(*) FILTER (is_stale) AS stale_rows,
    max(run_date - last_update_datetime::DATE) AS max_lag_days
FROM marked
GROUP BY ALL
