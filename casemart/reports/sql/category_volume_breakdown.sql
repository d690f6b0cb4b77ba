WITH nodes AS (
    SELECT 3 - bit_count(grouping(subject_name, reason_name, std_type))::BIGINT AS depth,
        subject_name, reason_name, std_type AS type_name, count(*) AS rec_count
    FROM listed_history
    GROUP BY ROLLUP (subject_name, reason_name, std_type)
    HAVING rec_count > 0
)
SELECT
    n.*,
    n.rec_count / (SELECT count(*) FROM listed_history) AS share_of_total,
    coalesce(n.rec_count / p.rec_count, 1) AS share_of_parent
FROM nodes n
LEFT JOIN nodes p ON p.depth = n.depth - 1
    AND coalesce(p.subject_name = n.subject_name, true)
    AND coalesce(p.reason_name = n.reason_name, true)
