-- Repairs to the surveys and observers change no total, so they are left out.
WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, 'abcdefghijklmnopqrstuvwxyz' AS small
),
cells AS (
    SELECT 'live_fish' AS layer, globalid, field_name, entered
    FROM live_fish UNPIVOT (entered FOR field_name IN (COLUMNS('^(str|ysn)')))
    UNION ALL
    SELECT 'carcasses', globalid, field_name, entered
    FROM carcasses
    UNPIVOT (entered FOR field_name IN (strCarcassSpecies, strDecomposedFresh, ysnCountedLast))
),
mended_cells AS (
    SELECT
        layer, globalid, field_name,
        coalesce(
            min(code) FILTER (code = entered),
            min(code) FILTER (
                translate(trim(code, ' '), big, small) = translate(trim(entered, ' '), big, small)
            ),
            entered
        ) AS meant
    FROM cells LEFT JOIN coded_values USING (layer, field_name), letters
    GROUP BY layer, globalid, field_name, entered
),
mended AS (
    SELECT layer, globalid, map_from_entries(list((field_name, meant) ORDER BY field_name)) AS field
    FROM mended_cells
    GROUP BY ALL
),
relinked AS (
    SELECT
        layer, r.globalid, r.objectid, r.SHAPE.x AS x, r.SHAPE.y AS y, quantity,
        coalesce(min(s.globalid) FILTER (s.globalid = parentglobalid), min(s.globalid))
            AS globalid_x
    FROM (
        SELECT
            'live_fish' AS layer, globalid, objectid, parentglobalid, SHAPE, intNumRedds AS quantity
        FROM live_fish
        UNION ALL
        SELECT 'carcasses', globalid, objectid, parentglobalid, SHAPE, intNumCarcasses
        FROM carcasses
    ) r, surveys s
    WHERE translate(s.globalid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ{}', 'abcdefghijklmnopqrstuvwxyz')
        = translate(parentglobalid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ{}', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY ALL
),
repaired AS (
    FROM relinked JOIN visit_context USING (globalid_x) LEFT JOIN mended USING (layer, globalid)
    WHERE countable
    QUALIFY layer = 'carcasses'
        OR (abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)) IS NOT TRUE
        OR row_number() OVER (
            PARTITION BY layer, globalid_x, x, y, quantity, field ORDER BY objectid, globalid
        ) = 1
),
figures AS (
    SELECT survey_year, strLiveSpecies AS species, fish AS live_entered
    FROM sightings
    WHERE countable
    UNION ALL BY NAME
    SELECT survey_year, strCarcassSpecies AS species, newly_dead AS carcasses_entered
    FROM finds
    WHERE countable AND species IS NOT NULL
    UNION ALL BY NAME
    SELECT
        survey_year, field['strLiveSpecies'] AS species,
        CASE
            WHEN new_protocol AND field['ysnPairs'] = 'yes'
                THEN if(field['strLiveSex'] = 'Unk', 3, 2)
            ELSE if(field['strLiveSex'] IN ('M', 'F', 'Unk'), 1, 0)
        END AS live_repaired
    FROM repaired
    WHERE layer = 'live_fish'
    UNION ALL BY NAME
    SELECT
        survey_year, field['strCarcassSpecies'] AS species,
        if(
            coalesce(field['ysnCountedLast'] = 'yes', field['strDecomposedFresh'] = 'Decomposed'),
            0,
            quantity
        ) AS carcasses_repaired
    FROM repaired
    WHERE layer = 'carcasses' AND species IS NOT NULL
)
SELECT survey_year, species, coalesce(sum(COLUMNS('_(entered|repaired)$')), 0)::BIGINT
FROM figures
GROUP BY survey_year, species
