SELECT
    globalid_x, strStream, dtmDate_Pacific, ysnLiveFish, globalid_y, strLiveSpecies, strLiveSex,
    ysnPairs, ysnReddBuilding, redds AS intNumRedds, strLiveFishRedd, strReddID, x, y,
    created_with_offset AS CreationDate_Pacific_x, intReddBuilding, dblPairs, intMales, intFemales,
    intUnknown
FROM sightings
WHERE survey_year = 2021 AND new_protocol
