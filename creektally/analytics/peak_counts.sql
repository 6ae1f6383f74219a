WITH records AS (
    SELECT strStream, survey_year, strLiveSpecies AS species, survey_day, fish, 0 AS dead, countable
    FROM sightings
    UNION ALL
    SELECT
        strStream, survey_year, strCarcassSpecies, survey_day, 0, coalesce(intNumCarcasses, 0),
        countable
    FROM finds
),
days AS (
    SELECT
        strStream, survey_year, species, survey_day AS peak_day, sum(fish)::BIGINT AS live_total,
        sum(dead)::BIGINT AS dead_total, sum(fish + dead)::BIGINT AS peak_count
    FROM records
    WHERE countable AND species IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM days
WHERE peak_count > 0
QUALIFY row_number() OVER (
    PARTITION BY strStream, survey_year, species ORDER BY peak_count DESC, peak_day
) = 1
