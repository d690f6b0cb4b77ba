WITH staged AS (
    SELECT r.*
    FROM page_records r
    JOIN pulls p USING (pull_id)
    JOIN complete_years y ON y.feed_year = p.feed_year
    WHERE y.data_last_edit_date > 0 AND greatest(open_datetime, last_update_datetime) > epoch_ms(0)
)
SELECT
    case_id, object_id, subject_name, coalesce(std_type_name, s.type_name) AS type_name,
    case_status, open_datetime, closed_datetime, last_update_datetime, geometry_x, geometry_y
FROM staged s LEFT JOIN category_map USING (subject_name, reason_name, type_name, title)
WHERE case_id IS NOT NULL AND NOT EXISTS (FROM staged WHERE case_status NOT IN (0, 1))
QUALIFY row_number() OVER (
    PARTITION BY case_id
    ORDER BY last_update_datetime DESC, object_id DESC, subject_name DESC, reason_name DESC,
        s.type_name DESC, title DESC, open_datetime DESC, case_status DESC, closed_datetime DESC,
        coord_x DESC, coord_y DESC, geometry_x DESC, geometry_y DESC
) = 1
