SELECT
    globalid, strStream, dtmDate_Pacific, strFullName, strTideStart, strWeather, dtmManualTimeStart,
    dtmManualTimeTurn, dtmManualTimeEnd, dtmManualTimeTotal, strStreamFlow, strViewingConditions,
    strViewingConditionsComments, ysnLiveFish, strLiveSpecies,
    coalesce(intLiveFish, 0) AS intLiveFish, intMales, intFemales, intUnknown, intReddBuilding,
    dblPairs, intNumRedds, strComments
FROM rostered
LEFT JOIN (SELECT * EXCLUDE (survey_year, strStream, dtmDate_Pacific) FROM live_sums)
    ON globalid_x = globalid
WHERE survey_year = 2021
