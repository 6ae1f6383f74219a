SELECT
    strStream, survey_year, redd_id, min(survey_day) AS first_day, max(survey_day) AS last_day,
    count(*) AS sightings, count(DISTINCT globalid_x) AS survey_count,
    last(strLiveSpecies ORDER BY survey_day, objectid, strLiveSpecies)
        FILTER (strLiveSpecies IS NOT NULL) AS species,
    count(DISTINCT strLiveSpecies) > 1 AS species_conflict
FROM sightings
WHERE located AND redd_id IS NOT NULL
GROUP BY ALL
