SELECT
    'Live Fish Summary' AS dataset, globalid, strLiveSpecies AS species,
    coalesce(intLiveFish, 0) AS total, intMales AS males, intFemales AS females,
    intUnknown AS unknown_sex
FROM visits v LEFT JOIN live_sums ON globalid_x = globalid AND strLiveSpecies IS NOT NULL
WHERE v.survey_year = 2021
UNION ALL
SELECT
    'Carcass Summary', globalid, strCarcassSpecies, coalesce(intNumCarcasses, 0), intNewMales,
    intNewFemales, intNewUnknown
FROM visits LEFT JOIN carcass_sums ON parentglobalid = globalid AND strCarcassSpecies IS NOT NULL
WHERE survey_year = 2021
