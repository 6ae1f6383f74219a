SELECT 'backup' AS bundle, 'Metadata' AS dataset, count(*) AS row_count, NULL::BIGINT AS total
FROM surveys
UNION ALL SELECT 'backup', 'Live Fish', count(*), NULL FROM live_fish
UNION ALL SELECT 'backup', 'Carcasses', count(*), NULL FROM carcasses
UNION ALL SELECT 'backup', 'Observers', count(*), NULL FROM observers
UNION ALL SELECT 'report', 'Metadata', count(*), NULL FROM visits WHERE survey_year = 2021
UNION ALL SELECT 'report', 'Live Fish', count(*), NULL FROM sightings WHERE survey_year = 2021
UNION ALL SELECT 'report', 'Carcasses', count(*), NULL FROM finds WHERE survey_year = 2021
UNION ALL
SELECT 'report', 'Live Fish Summary', count(*), coalesce(sum(intLiveFish), 0)::BIGINT
FROM visits v LEFT JOIN live_sums ON globalid_x = globalid
WHERE v.survey_year = 2021
UNION ALL
SELECT 'report', 'Carcass Summary', count(*), coalesce(sum(intNumCarcasses), 0)::BIGINT
FROM visits LEFT JOIN carcass_sums ON parentglobalid = globalid AND strCarcassSpecies IS NOT NULL
WHERE survey_year = 2021
UNION ALL
SELECT 'extract', 'Live Fish', count(*), NULL
FROM sightings
WHERE survey_year = 2021 AND new_protocol
