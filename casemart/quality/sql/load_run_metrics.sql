SELECT
    feed_year, load_date, count(*) AS loads, sum(record_cnt)::BIGINT AS records,
    sum(job_runtime) AS total_seconds, max(job_runtime) AS max_seconds,
    records / nullif(total_seconds, 0) AS records_per_second,
    floor(max(max(data_last_edit_date)) OVER (PARTITION BY feed_year ORDER BY load_date))::BIGINT
        AS watermark
FROM (SELECT DISTINCT *, epoch_ms(floor(job_start)::BIGINT * 1000)::DATE AS load_date FROM load_log)
GROUP BY feed_year, load_date
