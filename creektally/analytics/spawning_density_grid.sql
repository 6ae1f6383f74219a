WITH records AS (
    SELECT survey_year, x, y, globalid_x, 1 AS seen, intReddBuilding, 0 AS newly_dead
    FROM sightings
    WHERE usable
    UNION ALL
    SELECT survey_year, x, y, globalid_x, NULL, NULL, newly_dead FROM finds WHERE usable
)
SELECT
    survey_year, floor(x * 1000)::BIGINT AS cell_x, floor(y * 1000)::BIGINT AS cell_y,
    count(seen) AS sightings, count(intReddBuilding) AS building_sightings,
    sum(newly_dead)::BIGINT AS new_carcasses, count(DISTINCT globalid_x) AS survey_count
FROM records
WHERE survey_year IS NOT NULL
GROUP BY ALL
