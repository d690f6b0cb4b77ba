WITH marked AS (
    SELECT
        *,
        CASE
            WHEN data_last_edit_date IS NULL THEN 'failed'
            WHEN data_last_edit_date <= watermark THEN 'skipped'
            WHEN feed_year NOT IN (SELECT feed_year FROM complete_years) THEN 'failed'
            ELSE 'loaded'
        END AS outcome,
        (SELECT count(*) FROM load_delta d WHERE d.feed_year = y.feed_year) AS delta_rows
    FROM layers y
)
SELECT
    feed_year, outcome, watermark AS prior_watermark, data_last_edit_date, max_record_cnt,
    if(outcome = 'loaded', delta_rows, NULL) AS record_cnt,
    if(outcome = 'loaded', data_last_edit_date, watermark) AS new_watermark
FROM marked
