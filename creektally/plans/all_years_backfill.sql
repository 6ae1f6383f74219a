WITH entries AS (
    SELECT survey_year, strStream, 1 AS survey_rows, (strFullName IS NOT NULL)::INT AS rostered
    FROM rostered
    UNION ALL BY NAME SELECT survey_year, strStream, 1 AS live_rows FROM sightings
    UNION ALL BY NAME SELECT survey_year, strStream, 1 AS carcass_rows FROM finds
    UNION ALL BY NAME SELECT survey_year, strStream, intLiveFish AS live_total FROM live_sums
    UNION ALL BY NAME
    SELECT survey_year, strStream, intNumCarcasses AS carcass_total
    FROM finds
    WHERE strCarcassSpecies IS NOT NULL
)
SELECT survey_year, strStream, coalesce(sum(COLUMNS(* EXCLUDE (survey_year, strStream))), 0)::BIGINT
FROM entries
WHERE survey_year IS NOT NULL
GROUP BY survey_year, strStream
