SELECT DISTINCT * EXCLUDE (fetch_id, pull_id, result_offset, feature_index, feature)
FROM fetched_records
