WITH files AS (
    SELECT
        pq_path,
        (SELECT count(*) FROM load_log l WHERE l.pq_path = p.pq_path) AS log_rows,
        (SELECT first(record_cnt ORDER BY job_end DESC, record_cnt DESC)
            FROM load_log l WHERE l.pq_path = p.pq_path) AS logged_cnt,
        (SELECT count(*) FROM request_changes c WHERE c.pq_path = p.pq_path) AS lake_rows
    FROM (SELECT pq_path FROM load_log UNION SELECT pq_path FROM request_changes) p
)
SELECT
    *,
    CASE
        WHEN log_rows = 0 THEN 'unlogged'
        WHEN logged_cnt = lake_rows THEN 'ok'
        WHEN lake_rows = 0 THEN 'lost'
        ELSE 'count_differs'
    END AS outcome
FROM files
