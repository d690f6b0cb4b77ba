-- open columns: date_id, geography_id
SELECT case_id, object_id, category_id, case_status FROM listed_history
