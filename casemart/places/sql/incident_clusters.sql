WITH RECURSIVE links AS MATERIALIZED (SELECT case_id, other_id FROM near_cases),
labels(case_id, incident_id) USING KEY (case_id) AS (
    SELECT case_id, case_id FROM history_cases
    UNION ALL
    SELECT n.other_id, min(l.incident_id)
    FROM labels l
    JOIN links n ON n.case_id = l.case_id
    JOIN recurring.labels known ON known.case_id = n.other_id AND l.incident_id < known.incident_id
    GROUP BY n.other_id
)
SELECT *, count(*) OVER (PARTITION BY incident_id) AS incident_size FROM labels
