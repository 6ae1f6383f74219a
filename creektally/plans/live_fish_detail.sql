SELECT
    globalid_x, strStream, dtmDate_Pacific, ysnLiveFish, globalid_y, strLiveSpecies, strLiveSex,
    ysnPairs, ysnReddBuilding, intNumRedds, strLiveFishRedd, strReddID, x, y,
    CreationDate_Pacific AS CreationDate_Pacific_x
FROM sightings
WHERE survey_year = 2021
