WITH measured AS (
    SELECT
        pull_id, feed_year, expected_rows,
        (SELECT count(*) FROM pages g WHERE g.pull_id = p.pull_id) AS page_count,
        received_rows,
        (SELECT count(DISTINCT object_id) FROM page_records r WHERE r.pull_id = p.pull_id)
            AS distinct_objects
    FROM pulls p
)
SELECT
    *,
    CASE
        WHEN expected_rows IS NULL THEN 'no_count'
        WHEN received_rows < expected_rows THEN 'short'
        WHEN received_rows > expected_rows THEN 'excess'
        WHEN distinct_objects < received_rows THEN 'repeats'
        ELSE 'complete'
    END AS outcome
FROM measured
