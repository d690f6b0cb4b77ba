WITH planned AS (
    SELECT pull_id, expected_rows AS total, max_record_cnt,
        unnest(range(0, expected_rows, max_record_cnt)) AS result_offset
    FROM pulls JOIN layers USING (feed_year)
    WHERE expected_rows > 0 AND max_record_cnt > 0
),
sized AS (SELECT *, least(max_record_cnt, total - result_offset) AS expected_rows FROM planned)
SELECT
    pull_id, result_offset, expected_rows,
    count(fetch_id) AS attempts,
    CASE
        WHEN count(fetch_id) = 0 THEN 'missing'
        WHEN bool_or(len(features) = expected_rows) THEN 'landed'
        ELSE 'failed'
    END AS page_state
FROM sized LEFT JOIN fetches USING (pull_id, result_offset)
GROUP BY pull_id, result_offset, expected_rows
