SELECT
    ['year_species', 'year', 'species', 'all'][grouping(survey_year, strLiveSpecies) + 1] AS grain,
    survey_year, strLiveSpecies, coalesce(sum(fish), 0)::BIGINT AS live_total,
    count(DISTINCT globalid_x) AS survey_count, count(DISTINCT strStream) AS creek_count
FROM sightings
WHERE countable AND fish > 0
GROUP BY CUBE (survey_year, strLiveSpecies)
