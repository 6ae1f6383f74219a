SELECT
    globalid, strStream, dtmDate_Pacific, strFullName, strTideStart, strWeather, dtmManualTimeStart,
    dtmManualTimeTurn, dtmManualTimeEnd, dtmManualTimeTotal, strStreamFlow, strViewingConditions,
    strViewingConditionsComments, ysnCarcasses, strCarcassSpecies,
    coalesce(intNumCarcasses, 0) AS intTotalCarcasses, intCountedLast, intNewNumCarcasses,
    intNewMales, intNewFemales, intNewJuveniles, intNewUnknown, strComments
FROM rostered
LEFT JOIN carcass_sums ON parentglobalid = globalid AND strCarcassSpecies IS NOT NULL
WHERE survey_year = 2021
