WITH edits AS (
    FROM delivered
    WHERE case_id IS NOT NULL AND last_update_datetime IS NOT NULL AND subject_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id, last_update_datetime ORDER BY precedence DESC
    ) = 1
),
steps AS (
    SELECT case_id, case_status, subject_name AS from_subject,
        lead(subject_name) OVER (PARTITION BY case_id ORDER BY last_update_datetime) AS to_subject
    FROM edits
)
SELECT
    from_subject, to_subject, count(*) AS transfer_count, count(DISTINCT case_id) AS case_count,
    count(*) FILTER (case_status = 1) AS while_open_count
FROM steps
WHERE from_subject != to_subject
GROUP BY ALL
