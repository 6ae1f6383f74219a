WITH daily AS (
    SELECT
        strStream, survey_day, strCarcassSpecies, sum(intCountedLast)::BIGINT AS counted_last,
        sum(intNumCarcasses)::BIGINT AS found
    FROM finds
    WHERE located AND strCarcassSpecies IS NOT NULL
    GROUP BY ALL
),
recounts AS (
    SELECT
        * EXCLUDE (found),
        (
            SELECT max(v.survey_day)
            FROM visits v
            WHERE v.strStream = d.strStream AND v.survey_day < d.survey_day
        ) AS previous_day
    FROM daily d
    WHERE counted_last > 0
)
SELECT
    r.*, coalesce(p.found, 0) AS previous_total,
    greatest(r.counted_last - previous_total, 0) AS excess
FROM recounts r
LEFT JOIN daily p
    ON p.strStream = r.strStream AND p.strCarcassSpecies = r.strCarcassSpecies
    AND p.survey_day = r.previous_day
