SELECT
    case_id, last_update_datetime AS changed_at,
    if(max(case_status) = 0, 'closed', 'reopened') AS transition,
    lag(last_update_datetime) OVER timeline AS previous_update
FROM request_changes
WHERE case_id IS NOT NULL AND last_update_datetime IS NOT NULL AND case_status IN (0, 1)
GROUP BY case_id, last_update_datetime
WINDOW timeline AS (PARTITION BY case_id ORDER BY last_update_datetime)
QUALIFY max(case_status) != lag(max(case_status)) OVER timeline
