WITH listed AS (
    SELECT DISTINCT code AS species
    FROM coded_values
    WHERE field_name IN ('strLiveSpecies', 'strCarcassSpecies') AND code IS NOT NULL
),
open_events AS (
    SELECT globalid AS event_id, strStream, survey_day AS event_date FROM visits WHERE countable
),
recorded AS (
    SELECT
        parentglobalid AS event_id, strLiveSpecies AS species, 'live' AS kind,
        globalid AS record_id, fish::BIGINT AS individuals, x, y
    FROM sightings
    UNION ALL
    SELECT
        parentglobalid, strCarcassSpecies, if(is_recount, 'recount', 'carcass'), globalid,
        if(intNumCarcasses < 0, NULL, intNumCarcasses), SHAPE.x, SHAPE.y
    FROM classified
)
SELECT
    event_id, strStream, event_date, species, kind, record_id, individuals,
    if(shown, floor(100 * x) / 100, NULL) AS x, if(shown, floor(100 * y) / 100, NULL) AS y
FROM (SELECT *, abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0) AS shown FROM recorded)
JOIN open_events USING (event_id)
JOIN listed USING (species)
UNION ALL
SELECT e.*, l.species, 'absent', NULL, 0, NULL, NULL
FROM open_events e, listed l
WHERE NOT EXISTS (
    FROM recorded r
    WHERE r.event_id = e.event_id
        AND (r.species = l.species OR r.species IS NULL OR r.species NOT IN (FROM listed))
)
