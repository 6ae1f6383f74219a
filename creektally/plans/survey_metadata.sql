SELECT
    globalid, strStream, dtmDate_Pacific, strFullName, strTideStart, strWeather, dtmManualTimeStart,
    dtmManualTimeTurn, dtmManualTimeEnd, dtmManualTimeTotal, strStreamFlow, strViewingConditions,
    strViewingConditionsComments, ysnLiveFish, ysnCarcasses, strComments, CreationDate_Pacific
FROM rostered
WHERE survey_year = 2021
