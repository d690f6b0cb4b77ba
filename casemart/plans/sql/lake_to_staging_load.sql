SELECT * EXCLUDE (run_date, feed_year, pq_path), year(open_datetime) AS open_year
FROM request_changes
WHERE run_date = (SELECT max(run_date) FROM request_changes)
