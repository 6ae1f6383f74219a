WITH weeks AS (
    SELECT survey_year, date_trunc('week', survey_day)::DATE AS week_start, count(*) AS survey_count
    FROM visits
    WHERE countable
    GROUP BY ALL
),
days AS (
    SELECT survey_year, survey_day, strLiveSpecies, sum(fish) AS fish
    FROM sightings
    WHERE countable AND strLiveSpecies IS NOT NULL
    GROUP BY ALL
)
SELECT
    survey_year, week_start, strLiveSpecies, survey_count,
    sum(if(survey_day BETWEEN week_start AND week_start + 6, fish, 0))::BIGINT AS live_total,
    live_total / survey_count AS fish_per_survey,
    sum(if(survey_day <= week_start + 6, fish, 0))::BIGINT AS running_total
FROM weeks JOIN days USING (survey_year)
GROUP BY survey_year, week_start, strLiveSpecies, survey_count
