WITH records AS (
    SELECT 'Metadata' AS dataset, globalid, dtmDate, CreationDate, EditDate FROM surveys
    UNION ALL BY NAME
    SELECT 'Live Fish' AS dataset, globalid, parentglobalid, CreationDate, EditDate FROM live_fish
    UNION ALL BY NAME
    SELECT 'Observers' AS dataset, globalid, parentglobalid, CreationDate, EditDate FROM observers
)
SELECT
    dataset, globalid, parentglobalid,
    d.utc_text AS dtmDate, d.pacific_text AS dtmDate_Pacific,
    c.utc_text AS CreationDate, c.pacific_text AS CreationDate_Pacific,
    e.utc_text AS EditDate, e.pacific_text AS EditDate_Pacific
FROM records r
LEFT JOIN time_texts d ON d.utc = r.dtmDate
LEFT JOIN time_texts c ON c.utc = r.CreationDate
LEFT JOIN time_texts e ON e.utc = r.EditDate
UNION ALL BY NAME
SELECT
    'Carcasses' AS dataset, globalid, parentglobalid,
    strftime(epoch_ms(COLUMNS('Date$')), '%m/%d/%Y %H:%M:%S UTC+0000')
FROM carcasses
