SELECT
    globalid, strStream, strTideStart, strWeather, dtmManualTimeStart, dtmManualTimeTurn,
    dtmManualTimeEnd, strStreamFlow, strViewingConditions, strViewingConditionsComments,
    ysnLiveFish, ysnCarcasses, strComments
FROM surveys
