SELECT subject_name, reason_name, type_name, title FROM raw_requests
EXCEPT
SELECT subject_name, reason_name, type_name, title FROM category_map
