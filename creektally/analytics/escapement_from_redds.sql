WITH flags AS (
    SELECT
        strStream, survey_year, redd_id,
        last(strLiveSpecies ORDER BY survey_day, objectid, strLiveSpecies) AS species
    FROM sightings
    WHERE located AND redd_id IS NOT NULL AND strLiveSpecies IS NOT NULL
    GROUP BY ALL
),
sexes AS (
    SELECT
        survey_year, strCarcassSpecies AS species, sum(intNewMales) AS males,
        sum(intNewFemales) AS females
    FROM finds
    WHERE located AND intNumCarcasses > 0
    GROUP BY ALL
)
SELECT
    strStream, survey_year, species, count(*) AS redds,
    1 + (coalesce(males, 0) + 10) / (coalesce(females, 0) + 10) AS fish_per_redd,
    redds * fish_per_redd AS spawners
FROM flags LEFT JOIN sexes USING (survey_year, species)
GROUP BY strStream, survey_year, species, males, females
