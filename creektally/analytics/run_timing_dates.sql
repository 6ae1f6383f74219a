WITH single_fish AS (
    SELECT strStream, survey_year, strLiveSpecies, survey_day, unnest(range(fish)) FROM run_days
),
runs AS (
    SELECT
        strStream, survey_year, strLiveSpecies, count(*) AS live_total,
        list(survey_day ORDER BY survey_day) AS days
    FROM single_fish
    GROUP BY ALL
)
SELECT
    * EXCLUDE (days),
    days[1] AS first_day,
    days[(live_total + 9) // 10] AS day_10,
    days[(live_total + 1) // 2] AS day_50,
    days[(9 * live_total + 9) // 10] AS day_90,
    days[-1] AS last_day
FROM runs
