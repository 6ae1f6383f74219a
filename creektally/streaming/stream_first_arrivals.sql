SELECT strStream, survey_year, strLiveSpecies, survey_day AS first_day, globalid_x, globalid_y
FROM sightings
WHERE located AND strLiveSpecies IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY strStream, survey_year, strLiveSpecies ORDER BY survey_day, objectid, globalid_y
) = 1
