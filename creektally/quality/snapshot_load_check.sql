WITH cells AS (
    SELECT 'surveys' AS layer, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM surveys)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'live_fish', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM live_fish)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'carcasses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM carcasses)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'observers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM observers)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
),
fields AS (
    SELECT layer, column_name AS field_name, column_type = 'VARCHAR' AS is_text
    FROM (
        SELECT 'surveys' AS layer, * FROM (DESCRIBE surveys)
        UNION ALL SELECT 'live_fish', * FROM (DESCRIBE live_fish)
        UNION ALL SELECT 'carcasses', * FROM (DESCRIBE carcasses)
        UNION ALL SELECT 'observers', * FROM (DESCRIBE observers)
    )
)
SELECT
    f.layer, f.field_name, count(c.layer) AS row_count, count(c.layer) - count(cell) AS null_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM fields f LEFT JOIN cells c ON (c.layer, c.field_name) = (f.layer, f.field_name)
GROUP BY f.layer, f.field_name, is_text
