WITH moments AS (
    SELECT pull_id, fetched_at AS t FROM feed_pages
    UNION SELECT pull_id, fetched_at FROM feed_counts
),
fullest AS (
    SELECT m.pull_id, t, result_offset, max(len(features)) AS page_rows
    FROM moments m LEFT JOIN fetches f ON f.pull_id = m.pull_id AND f.fetched_at <= t
    GROUP BY ALL
),
totals AS (SELECT pull_id, t, coalesce(sum(page_rows), 0) AS landed FROM fullest GROUP BY ALL)
SELECT pull_id, feed_year, expected_rows, min(t) AS completed_at
FROM pulls JOIN totals USING (pull_id)
WHERE t >= fetched_at AND landed >= expected_rows
GROUP BY ALL
