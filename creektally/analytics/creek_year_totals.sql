WITH records AS (
    SELECT strStream, survey_year, strLiveSpecies AS species, globalid_x, fish, 0 AS newly_dead
    FROM sightings
    WHERE countable
    UNION ALL
    SELECT strStream, survey_year, strCarcassSpecies, globalid_x, 0, newly_dead
    FROM finds
    WHERE countable AND strCarcassSpecies IS NOT NULL
)
SELECT
    strStream, survey_year, species, sum(fish)::BIGINT AS live_total,
    sum(newly_dead)::BIGINT AS new_carcasses, count(DISTINCT globalid_x) AS surveys_with_records
FROM records
GROUP BY ALL
