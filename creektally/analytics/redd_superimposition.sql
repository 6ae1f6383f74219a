WITH nests AS (
    SELECT * FROM sightings WHERE located AND is_redd AND usable
),
pairs AS (
    SELECT
        a.globalid, strStream, survey_year,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.y - a.y) / 2) ^ 2
            + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2
        ))) AS metres
    FROM nests a JOIN nests b USING (strStream, survey_year)
    WHERE a.strLiveSpecies <> b.strLiveSpecies AND b.survey_day < a.survey_day
)
SELECT globalid, strStream, survey_year, count(*) AS earlier_sightings, min(metres) AS nearest_m
FROM pairs
WHERE metres <= 5
GROUP BY ALL
