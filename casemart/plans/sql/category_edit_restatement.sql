WITH requested AS (
    SELECT subject_name, reason_name, type_name, title, count(*) AS n FROM raw_requests GROUP BY ALL
)
SELECT
    md5(concat_ws('-', subject_name, reason_name, e.type_name, e.title)) AS category_id,
    subject_name, reason_name, e.type_name AS orig_type_name, e.title AS orig_title,
    coalesce(m.std_type_name, r.type_name) AS old_type_name,
    coalesce(m.std_title, r.title) AS old_title,
    if(m.std_title IS NULL AND n > 0, 'NEW', m.source) AS old_source,
    e.std_type_name AS type_name, e.std_title AS title, e.source, coalesce(n, 0) AS request_rows
FROM category_edits e
LEFT JOIN category_map m USING (subject_name, reason_name, type_name, title)
LEFT JOIN requested r USING (subject_name, reason_name, type_name, title)
WHERE (old_type_name, old_title, old_source)
    IS DISTINCT FROM (e.std_type_name, e.std_title, e.source)
