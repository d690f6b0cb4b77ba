WITH loaded AS (
    FROM load_delta
    WHERE case_id IS NOT NULL AND NOT EXISTS (FROM load_delta WHERE case_status NOT IN (0, 1))
    QUALIFY row_number() OVER (
        PARTITION BY case_id
        ORDER BY last_update_datetime DESC, object_id DESC, subject_name DESC, reason_name DESC,
            type_name DESC, title DESC, open_datetime DESC
    ) = 1
),
cases AS (FROM loaded UNION ALL BY NAME FROM merged_cases ANTI JOIN loaded USING (case_id))
SELECT
    year(open_datetime) AS open_year, month(open_datetime) AS open_month, subject_name, reason_name,
    coalesce(m.std_type_name, c.type_name) AS type_name, coalesce(m.std_title, c.title) AS title,
    count(*) AS rec_count
FROM cases c LEFT JOIN category_map m USING (subject_name, reason_name, type_name, title)
GROUP BY ALL
