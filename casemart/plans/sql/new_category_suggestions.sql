WITH unlisted AS (
    SELECT subject_name, reason_name, type_name, count(*) AS row_count
    FROM history
    WHERE NOT is_listed AND type_name IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *, (
        SELECT min({
            edit_distance: levenshtein(
                lower(regexp_replace(u.type_name, '[^A-Za-z0-9]', '', 'g')),
                lower(regexp_replace(m.type_name, '[^A-Za-z0-9]', '', 'g'))
            ),
            is_foreign:
                (u.subject_name, u.reason_name) IS DISTINCT FROM (m.subject_name, m.reason_name),
            suggested_type: m.std_type_name
        })
        FROM category_map m
    ) AS best
    FROM unlisted u
)
SELECT * EXCLUDE best, best.suggested_type, best.edit_distance FROM scored
