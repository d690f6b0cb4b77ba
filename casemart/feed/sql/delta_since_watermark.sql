SELECT
    pull_id, result_offset, feature_index, feed_year, case_id, open_datetime, last_update_datetime,
    if(open_datetime > cutoff, 'opened', 'updated') AS change_kind
FROM page_records
WHERE open_datetime > cutoff OR last_update_datetime > cutoff
