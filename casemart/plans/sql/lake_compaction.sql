WITH tiered AS (
    SELECT *, if(max(run_date) OVER () - run_date >= 30, 'archive', 'recent') AS tier FROM changes
)
SELECT
    case_id, object_id, subject_name, reason_name, type_name, title, open_datetime, case_status,
    closed_datetime, coord_x, coord_y, last_update_datetime, geometry_x, geometry_y, run_date, tier
FROM tiered
QUALIFY tier = 'recent' OR case_id IS NULL
    OR row_number() OVER (PARTITION BY tier, case_id ORDER BY run DESC, precedence DESC) = 1
