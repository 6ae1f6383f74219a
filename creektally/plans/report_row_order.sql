SELECT
    row_number() OVER (
        ORDER BY strStream NULLS LAST, dtmDate_Pacific, objectid_x, objectid, globalid_y
    ) AS row_no,
    strStream, dtmDate_Pacific, globalid_x, globalid_y
FROM sightings
WHERE survey_year = 2021
