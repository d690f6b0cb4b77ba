SELECT
    feed_year, max_record_cnt, data_last_edit_date, watermark,
    strftime(epoch_ms(watermark), '%Y-%m-%d %H:%M:%S') AS cutoff_text,
    coalesce(data_last_edit_date > watermark, false) AS needs_load
FROM layers
