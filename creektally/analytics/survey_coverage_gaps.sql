WITH days AS (
    SELECT
        strStream, survey_year, survey_day, count(*) AS walks,
        lead(survey_day) OVER (PARTITION BY strStream, survey_year ORDER BY survey_day) - survey_day
            AS gap
    FROM visits
    WHERE located
    GROUP BY strStream, survey_year, survey_day
)
SELECT
    strStream, survey_year, sum(walks)::BIGINT AS survey_count, count(*) AS survey_days,
    min(survey_day) AS first_day, max(survey_day) AS last_day, max(gap)::INT AS longest_gap,
    first(survey_day ORDER BY gap DESC, survey_day) FILTER (gap IS NOT NULL) AS longest_gap_from,
    count(*) FILTER (gap > 14) AS long_gaps
FROM days
GROUP BY ALL
