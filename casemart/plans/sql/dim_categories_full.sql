SELECT
    md5(concat_ws('-', subject_name, reason_name, m.type_name, m.title)) AS category_id,
    subject_name, reason_name, std_type_name AS type_name, std_title AS title,
    m.type_name AS orig_type_name, m.title AS orig_title, source
FROM category_map m
