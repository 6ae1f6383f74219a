WITH stacked AS (
    SELECT
        'live_fish' AS layer, globalid, parentglobalid, strLiveSpecies AS species,
        strLiveSex AS sex, intNumRedds, SHAPE, CreationDate AS created
    FROM live_fish
    UNION ALL BY NAME
    SELECT
        'carcasses' AS layer, globalid, parentglobalid, strCarcassSpecies AS species,
        strCarcassSex AS sex, intNumCarcasses, SHAPE, epoch_ms(CreationDate) AS created
    FROM carcasses
)
SELECT
    layer, globalid, parentglobalid, strStream, survey_day, species, sex, intNumRedds,
    intNumCarcasses, SHAPE.x AS x, SHAPE.y AS y,
    timezone('US/Pacific', timezone('UTC', created)) AS created_pacific
FROM stacked LEFT JOIN visit_context ON globalid_x = parentglobalid
