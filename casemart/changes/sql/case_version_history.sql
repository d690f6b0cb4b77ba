WITH edits AS (
    SELECT *, (case_status, subject_name, type_name) AS state
    FROM delivered
    WHERE case_id IS NOT NULL AND last_update_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id, last_update_datetime ORDER BY precedence DESC
    ) = 1
),
starts AS (
    FROM edits
    QUALIFY state
        IS DISTINCT FROM lag(state) OVER (PARTITION BY case_id ORDER BY last_update_datetime)
)
SELECT
    case_id, row_number() OVER timeline AS version_no, case_status, subject_name, type_name,
    last_update_datetime AS valid_from, lead(last_update_datetime) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY case_id ORDER BY last_update_datetime)
