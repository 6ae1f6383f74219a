WITH entries AS (
    SELECT 'surveys' AS layer, objectid, field_name, bad_value
    FROM surveys UNPIVOT (bad_value FOR field_name IN (COLUMNS('^(str|ysn)|or$|globalid|Manual')))
    UNION ALL
    SELECT 'live_fish', objectid, field_name, bad_value
    FROM live_fish UNPIVOT (bad_value FOR field_name IN (COLUMNS('^(str|ysn)|or$|globalid')))
    UNION ALL
    SELECT 'carcasses', objectid, field_name, bad_value
    FROM carcasses UNPIVOT (bad_value FOR field_name IN (COLUMNS('^(str|ysn)|or$|globalid')))
),
tallies AS (
    SELECT layer, field_name, bad_value, count(*) AS row_count, min(objectid) AS first_objectid
    FROM entries
    GROUP BY ALL
),
letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small
)
SELECT
    t.*,
    min(code) FILTER (
        translate(trim(code, ' '), big, small) = translate(trim(bad_value, ' '), big, small)
    ) AS suggested_code
FROM tallies t JOIN coded_values USING (layer, field_name), letters
GROUP BY ALL
HAVING NOT bool_or(code = bad_value)
