WITH split AS (
    SELECT line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM category_csv
    WHERE line_no > (SELECT min(line_no) FROM category_csv)
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}')
),
unquoted AS (
    SELECT line_no,
        [nullif(if(w[1] = '"', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS fields
    FROM split
)
SELECT
    fields[1] AS subject_name, fields[2] AS reason_name, fields[3] AS type_name, fields[4] AS title,
    fields[5] AS std_type_name, fields[6] AS std_title, fields[7] AS source
FROM unquoted
WHERE list_count(fields[1:6]) = 6
QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1:4])
