WITH entries AS (
    SELECT e.*, v.strStream, v.survey_year, v.located
    FROM (
        SELECT
            'live_fish' AS layer, globalid, parentglobalid, strLiveSpecies AS species,
            intNumRedds AS entered
        FROM live_fish
        UNION ALL
        SELECT 'carcasses', globalid, parentglobalid, strCarcassSpecies, intNumCarcasses
        FROM carcasses
    ) e
    LEFT JOIN visits v ON v.globalid = e.parentglobalid
    WHERE entered IS NOT NULL
),
maxima AS (
    SELECT layer, species, list(entered ORDER BY entered)[(95 * count(*) + 99) // 100] AS usual_max
    FROM entries
    WHERE entered > 0
    GROUP BY ALL
)
SELECT
    e.layer, globalid, e.species, entered, usual_max,
    CASE
        WHEN entered < 0 THEN 'negative'
        WHEN entered > 5 * usual_max::HUGEINT THEN 'too_large'
    END AS problem,
    strStream, survey_year,
    try_cast(sum(if(located, entered, NULL)) OVER creek AS BIGINT) AS creek_total
FROM entries e
LEFT JOIN maxima m ON m.layer = e.layer AND m.species IS NOT DISTINCT FROM e.species
WINDOW creek AS (PARTITION BY e.layer, e.species, strStream, survey_year)
QUALIFY problem IS NOT NULL
