WITH curve AS (
    SELECT strStream, survey_year, strLiveSpecies, survey_day, coalesce(fish, 0) AS fish
    FROM (SELECT DISTINCT strStream, survey_year, strLiveSpecies FROM run_days)
    JOIN (SELECT DISTINCT strStream, survey_year, survey_day FROM visits WHERE countable)
        USING (strStream, survey_year)
    LEFT JOIN run_days USING (strStream, survey_year, strLiveSpecies, survey_day)
),
stretches AS (
    SELECT
        *, survey_day - lag(survey_day) OVER run AS gap, (fish + lag(fish) OVER run) / 2 AS height
    FROM curve
    WINDOW run AS (PARTITION BY strStream, survey_year, strLiveSpecies ORDER BY survey_day)
)
SELECT
    strStream, survey_year, strLiveSpecies, count(*) AS survey_days,
    sum(if(gap <= 30, gap * height, 0)) AS fish_days, fish_days / 10 AS spawners
FROM stretches
GROUP BY strStream, survey_year, strLiveSpecies
