-- CSV cannot tell empty text from null.
SELECT
    nullif(globalid_x, '') AS globalid_x, nullif(strStream, '') AS strStream, dtmDate_Pacific,
    nullif(ysnLiveFish, '') AS ysnLiveFish, nullif(globalid_y, '') AS globalid_y,
    nullif(COLUMNS('strLiveSpecies|strLiveSex|ysnPairs|ysnReddBuilding'), ''),
    redds AS intNumRedds, nullif(COLUMNS('strLiveFishRedd|strReddID'), ''), x, y,
    created_with_offset AS CreationDate_Pacific_x, intReddBuilding, dblPairs, intMales, intFemales,
    intUnknown
FROM sightings
WHERE survey_year = 2021 AND new_protocol
