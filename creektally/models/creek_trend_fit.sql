WITH levels AS (
    SELECT strStream, survey_year, ln(1 + avg(fish)) AS height
    FROM counted_visits
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    strStream, count(*) AS year_count, min(survey_year) AS first_year,
    max(survey_year) AS last_year, exp(regr_slope(height, survey_year)) AS yearly_factor,
    exp(regr_intercept(height, survey_year) + regr_slope(height, survey_year) * max(survey_year))
        AS last_fitted
FROM levels
GROUP BY strStream
HAVING count(*) >= 3
