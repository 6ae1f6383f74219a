SELECT 'surveys' AS layer, globalid, field_name, 'bad_clock' AS problem, bad_value
FROM (
    SELECT
        globalid,
        unnest(['dtmManualTimeStart', 'dtmManualTimeEnd']) AS field_name,
        unnest([dtmManualTimeStart, dtmManualTimeEnd]) AS bad_value
    FROM surveys
    WHERE dtmDate IS NOT NULL
)
WHERE bad_value IS NOT NULL AND bad_value NOT IN (SELECT clock FROM clocks)
UNION ALL
SELECT 'observers', globalid, field_name, 'null_name', NULL
FROM (
    SELECT
        globalid,
        unnest(['strFirstName', 'strLastName']) AS field_name,
        unnest([strFirstName, strLastName]) AS part
    FROM observers
    WHERE parentglobalid IS NOT NULL
)
WHERE part IS NULL
