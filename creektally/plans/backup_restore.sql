WITH records AS (
    SELECT 'surveys' AS layer, strComments AS free_text, * FROM surveys
    UNION ALL BY NAME SELECT 'live_fish' AS layer, strReddID AS free_text, * FROM live_fish
    UNION ALL BY NAME SELECT 'observers' AS layer, strLastName AS free_text, * FROM observers
    UNION ALL BY NAME
    SELECT
        'carcasses' AS layer, strCarcassSpecies AS free_text,
        * REPLACE (epoch_ms(CreationDate) AS CreationDate, epoch_ms(EditDate) AS EditDate)
    FROM carcasses
)
SELECT
    layer, globalid, objectid, parentglobalid, free_text,
    date_trunc('second', dtmDate) AS dtmDate,
    date_trunc('second', CreationDate) AS CreationDate,
    date_trunc('second', EditDate) AS EditDate,
    SHAPE.x AS x, SHAPE.y AS y
FROM records
