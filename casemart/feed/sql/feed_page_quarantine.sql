SELECT
    fetch_id, pull_id, result_offset,
    CASE
        WHEN coalesce(page_json, '') = '' THEN 'empty'
        WHEN NOT json_valid(page_json) THEN 'not_json'
        WHEN json_type(answer, '$.error') = 'OBJECT' THEN 'service_error'
        ELSE 'no_features'
    END AS reason,
    try_cast(answer ->> '$.error.code' AS BIGINT) AS error_code,
    EXISTS (FROM pages p WHERE p.pull_id = f.pull_id AND p.result_offset = f.result_offset)
        AS recovered
FROM fetches f
WHERE features IS NULL
