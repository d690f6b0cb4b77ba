WITH described AS (
    SELECT
        run_date,
        unnest(['subject_name', 'source', 'case_status', 'has_place', 'is_listed']) AS aspect,
        unnest([subject_name, source, case_status::TEXT, has_place::TEXT, is_listed::TEXT]) AS val
    FROM changes
),
mixes AS (SELECT run_date, aspect, val, count(*) AS n FROM described GROUP BY ALL),
gains AS (
    SELECT
        m.run_date, m.aspect, m.val, m.n,
        m.n / sum(m.n) OVER (PARTITION BY m.run_date, m.aspect)
            - sum(if(e.val IS NOT DISTINCT FROM m.val, e.n, 0)) / sum(e.n) AS gain
    FROM mixes m JOIN mixes e ON e.aspect = m.aspect AND e.run_date < m.run_date
    GROUP BY m.run_date, m.aspect, m.val, m.n
)
SELECT
    run_date,
    aspect,
    sum(n)::BIGINT AS row_count,
    sum(greatest(gain, 0)) AS shifted_share,
    first(val ORDER BY gain DESC, val NULLS FIRST) AS top_value,
    max(gain) AS top_gain
FROM gains
GROUP BY ALL
