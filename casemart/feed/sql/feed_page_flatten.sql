SELECT * EXCLUDE (fetch_id, feed_year, feature, cutoff) FROM page_records
