SELECT
    globalid_x, globalid_y, if(new_protocol, 'new', 'old') AS protocol, redds AS intNumRedds,
    intReddBuilding, dblPairs, intMales, intFemales, intUnknown
FROM sightings
WHERE new_protocol IS NOT NULL
UNION ALL BY NAME
SELECT globalid_x, globalid_y FROM sightings WHERE new_protocol IS NULL
