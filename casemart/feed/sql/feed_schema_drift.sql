WITH declared AS (
    SELECT unnest(['SUBJECTNAME', 'REASONNAME', 'TYPENAME', 'TITLE']) AS attribute_name,
        ['NULL', 'VARCHAR'] AS allowed
    UNION ALL
    SELECT unnest(['CASEID', 'OBJECTID', 'OPENEDDATETIME', 'CASESTATUS', 'CLOSEDDATETIME',
        'XCOORD', 'YCOORD', 'LastUpdateDate']), ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
),
named AS (
    SELECT feed_year, unnest(json_keys(feature, '$.attributes')) AS attribute_name FROM page_records
    UNION
    SELECT feed_year, unnest((SELECT list(attribute_name) FROM declared)) FROM page_records
),
typed AS (
    SELECT feed_year, attribute_name, allowed,
        json_type(feature, '/attributes/' || attribute_name) AS kind
    FROM named JOIN page_records USING (feed_year) LEFT JOIN declared USING (attribute_name)
)
SELECT
    feed_year, attribute_name,
    allowed IS NOT NULL AS expected,
    count(kind) AS present_count,
    count(*) - count(kind) AS absent_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (NOT list_contains(allowed, kind)) AS wrong_type_count
FROM typed
GROUP BY ALL
