WITH levels AS (
    SELECT
        unnest(['subject', 'reason', 'type', 'title']) AS category_level,
        unnest((SELECT [list(subject_name), list(reason_name), list(std_type), list(std_title)]
            FROM history)) AS requested,
        unnest((SELECT [list(subject_name), list(reason_name), list(std_type_name), list(std_title)]
            FROM category_map)) AS listed
)
SELECT
    category_level,
    coalesce(len(list_distinct(requested)), 0) AS name_count,
    coalesce(len(list_distinct(listed)), 0) AS mapped_names,
    name_count - coalesce(len(list_intersect(requested, listed)), 0) AS unmapped_names
FROM levels
