WITH mapped AS (
    SELECT * FROM finds WHERE located AND usable AND strCarcassSpecies IS NOT NULL
),
pairs AS (
    SELECT
        a.globalid, b.globalid AS redd_sighting, b.objectid,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.y - a.y) / 2) ^ 2
            + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2
        ))) AS distance_m
    FROM mapped a JOIN (FROM sightings WHERE is_redd AND usable) b USING (strStream, survey_year)
    WHERE strCarcassSpecies = strLiveSpecies AND b.survey_day <= a.survey_day
),
closest AS (
    SELECT *
    FROM pairs
    WHERE distance_m <= 50
    QUALIFY row_number() OVER (
        PARTITION BY globalid ORDER BY distance_m, objectid, redd_sighting
    ) = 1
)
SELECT globalid, redd_sighting, distance_m FROM mapped LEFT JOIN closest USING (globalid)
