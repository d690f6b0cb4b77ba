-- Relations that the query specifications share.
WITH
-- Every delivered row. Among rows of one case, the greater precedence is the newer version.
delivered AS (
    SELECT
        r.*,
        coalesce(run_date::VARCHAR, 'history') AS batch,
        coalesce(run_date, DATE '0001-01-01') AS run,
        dense_rank() OVER (
            ORDER BY last_update_datetime NULLS FIRST, object_id NULLS FIRST,
                subject_name NULLS FIRST, reason_name NULLS FIRST, type_name NULLS FIRST,
                title NULLS FIRST, open_datetime NULLS FIRST, case_status NULLS FIRST,
                closed_datetime NULLS FIRST, coord_x NULLS FIRST, coord_y NULLS FIRST,
                geometry_x NULLS FIRST, geometry_y NULLS FIRST
        ) AS precedence,
        m.std_type_name IS NOT NULL AS is_listed,
        coalesce(m.std_type_name, type_name) AS std_type,
        coalesce(m.std_title, title) AS std_title,
        m.source,
        md5(concat_ws('-', coalesce(subject_name, '_null_'), coalesce(reason_name, '_null_'),
            coalesce(type_name, '_null_'), coalesce(title, '_null_'))) AS category_id,
        year(open_datetime) AS open_year,
        month(open_datetime) AS open_month,
        date_sub('minute', open_datetime, closed_datetime) AS duration_minutes,
        sign(duration_minutes) * ((abs(duration_minutes) * 100 + 30) // 60) / 100 AS duration_hours,
        sign(duration_minutes) * ((abs(duration_minutes) * 100 + 720) // 1440) / 100
            AS duration_days,
        if(closed_datetime >= open_datetime, duration_minutes, NULL) AS resolved_minutes,
        coalesce(isfinite(coord_x) AND isfinite(coord_y) AND coord_x != 0 AND coord_y != 0, false)
            AS has_place
    FROM (FROM raw_requests UNION ALL BY NAME FROM request_changes) r
    LEFT JOIN category_map m USING (subject_name, reason_name, type_name, title)
),
history AS (FROM delivered WHERE run_date IS NULL),
changes AS (FROM delivered WHERE run_date IS NOT NULL),
listed_history AS (FROM history WHERE is_listed),
run_cases AS (
    FROM delivered
    WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_id, run ORDER BY precedence DESC, feed_year DESC
    ) = 1
),
history_cases AS (FROM run_cases WHERE run_date IS NULL),
comparable_cases AS (
    FROM history_cases WHERE std_type IS NOT NULL AND open_datetime IS NOT NULL AND has_place
),
-- Each case as the last run to deliver it left it, and as its newest version from any run.
merged_cases AS (FROM run_cases QUALIFY run = max(run) OVER (PARTITION BY case_id)),
newest_cases AS (
    FROM run_cases QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY precedence DESC) = 1
),
-- The same as merged_cases, but without the runs that the status check blocks.
blocked_runs AS (SELECT DISTINCT run FROM delivered WHERE case_status NOT IN (0, 1)),
gated_cases AS (
    FROM run_cases
    WHERE run NOT IN (FROM blocked_runs)
    QUALIFY run = max(run) OVER (PARTITION BY case_id)
),
watermarks AS (
    SELECT feed_year, floor(max(data_last_edit_date))::BIGINT AS watermark
    FROM load_log
    GROUP BY ALL
),
layers AS (
    SELECT
        feed_year,
        try_cast(meta_json AS JSON) AS answer,
        try_cast(answer ->> '$.maxRecordCount' AS BIGINT) AS max_record_cnt,
        try_cast(answer ->> '$.editingInfo.dataLastEditDate' AS BIGINT) AS data_last_edit_date,
        coalesce(watermark, 0) AS watermark
    FROM feed_layers LEFT JOIN watermarks USING (feed_year)
),
fetches AS (
    SELECT
        *,
        try_cast(page_json AS JSON) AS answer,
        if(json_type(answer, '$.features') = 'ARRAY', answer -> '$.features[*]', NULL) AS features
    FROM feed_pages
),
pages AS (
    FROM fetches
    WHERE features IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY pull_id, result_offset)
),
fetched_records AS (
    SELECT
        *,
        try_cast(feature ->> '$.attributes.CASEID' AS BIGINT) AS case_id,
        try_cast(feature ->> '$.attributes.OBJECTID' AS BIGINT) AS object_id,
        feature ->> '$.attributes.SUBJECTNAME' AS subject_name,
        feature ->> '$.attributes.REASONNAME' AS reason_name,
        feature ->> '$.attributes.TYPENAME' AS type_name,
        feature ->> '$.attributes.TITLE' AS title,
        epoch_ms(try_cast(feature ->> '$.attributes.OPENEDDATETIME' AS BIGINT)) AS open_datetime,
        try_cast(feature ->> '$.attributes.CASESTATUS' AS BIGINT) AS case_status,
        epoch_ms(try_cast(feature ->> '$.attributes.CLOSEDDATETIME' AS BIGINT)) AS closed_datetime,
        try_cast(feature ->> '$.attributes.XCOORD' AS DOUBLE) AS coord_x,
        try_cast(feature ->> '$.attributes.YCOORD' AS DOUBLE) AS coord_y,
        epoch_ms(try_cast(feature ->> '$.attributes.LastUpdateDate' AS BIGINT))
            AS last_update_datetime,
        try_cast(feature ->> '$.geometry.x' AS DOUBLE) AS geometry_x,
        try_cast(feature ->> '$.geometry.y' AS DOUBLE) AS geometry_y
    FROM (
        SELECT fetch_id, pull_id, feed_year, result_offset,
            unnest(range(len(features))) AS feature_index, unnest(features) AS feature
        FROM fetches
    )
),
page_records AS (
    SELECT r.*, epoch_ms(coalesce(watermark, 0) // 1000 * 1000) AS cutoff
    FROM fetched_records r LEFT JOIN watermarks USING (feed_year)
    WHERE fetch_id IN (SELECT fetch_id FROM pages)
),
pulls AS (
    SELECT
        c.*,
        try_cast(try_cast(count_json AS JSON) ->> '$.count' AS BIGINT) AS expected_rows,
        (SELECT coalesce(sum(len(features)), 0) FROM pages p WHERE p.pull_id = c.pull_id)::BIGINT
            AS received_rows
    FROM feed_counts c
),
complete_years AS (
    FROM layers
    WHERE feed_year NOT IN (
        SELECT feed_year FROM pulls WHERE expected_rows IS DISTINCT FROM received_rows
    )
),
-- What a load on top of the logged watermarks stages, under the year of each record's pull.
load_delta AS (
    SELECT r.* REPLACE (y.feed_year AS feed_year)
    FROM page_records r
    JOIN pulls p USING (pull_id)
    JOIN complete_years y ON y.feed_year = p.feed_year
    WHERE y.data_last_edit_date > y.watermark
        AND greatest(open_datetime, last_update_datetime) > epoch_ms(y.watermark // 1000 * 1000)
),
near_cases AS (
    SELECT
        a.case_id, a.open_datetime, b.case_id AS other_id, b.open_datetime AS other_open,
        sqrt((a.coord_x - b.coord_x) ** 2 + (a.coord_y - b.coord_y) ** 2) AS distance
    FROM comparable_cases a JOIN comparable_cases b USING (std_type)
    WHERE abs(epoch_us(a.open_datetime) - epoch_us(b.open_datetime)) <= 86_400_000_000
        AND distance <= 50
),
ring_edges AS (
    SELECT neighborhood_id, unnest(boundary) AS a, unnest(boundary[2:] || [boundary[1]]) AS b
    FROM neighborhoods
    WHERE len(boundary) >= 4
        AND len([p FOR p IN boundary IF isfinite(p.x) AND isfinite(p.y)]) = len(boundary)
),
located_points AS (
    SELECT geometry_x, geometry_y, min(neighborhood_id) AS neighborhood_id, count(*) AS match_count
    FROM (
        SELECT geometry_x, geometry_y, neighborhood_id
        FROM (SELECT DISTINCT geometry_x, geometry_y FROM raw_requests)
        JOIN ring_edges ON geometry_y >= least(a.y, b.y) AND geometry_y < greatest(a.y, b.y)
        WHERE geometry_x < a.x + (geometry_y - a.y) / (b.y - a.y) * (b.x - a.x)
        GROUP BY ALL
        HAVING count(*) % 2 = 1
    )
    GROUP BY ALL
)
