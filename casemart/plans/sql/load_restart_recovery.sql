SELECT
    run_date, feed_year, count(*) AS record_cnt,
    (SELECT count(*) FROM merged_cases m WHERE m.run = c.run_date AND m.feed_year = c.feed_year)
        AS cases_held
FROM request_changes c
GROUP BY run_date, feed_year
