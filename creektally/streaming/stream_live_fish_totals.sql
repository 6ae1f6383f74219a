SELECT
    strStream, survey_year, strLiveSpecies, count(*) AS sightings, sum(fish)::BIGINT AS live_total,
    max(survey_day) AS latest_day
FROM sightings
WHERE countable
GROUP BY ALL
