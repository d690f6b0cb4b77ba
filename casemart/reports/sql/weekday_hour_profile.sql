SELECT
    subject_name, isodow(local_time) AS local_weekday, hour(local_time) AS local_hour,
    count(*) AS rec_count,
    count(*) / sum(count(*)) OVER (PARTITION BY subject_name) AS subject_share
FROM (
    SELECT *, timezone('America/Chicago', timezone('UTC', open_datetime)) AS local_time
    FROM listed_history
    WHERE open_datetime IS NOT NULL
)
GROUP BY subject_name, local_weekday, local_hour
