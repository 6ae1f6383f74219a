SELECT
    globalid_x, strStream, dtmDate_Pacific, strLiveSpecies, intLiveFish, intMales, intFemales,
    intUnknown, dblPairs, intReddBuilding, intNumRedds
FROM live_sums
WHERE survey_year = 2021
