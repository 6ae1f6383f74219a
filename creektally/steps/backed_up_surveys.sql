SELECT
    globalid, objectid, strStream, d.utc_text AS dtmDate, dtmManualTimeStart, dtmManualTimeTurn,
    dtmManualTimeEnd, strTideStart, strWeather, strStreamFlow, strViewingConditions,
    strViewingConditionsComments, ysnLiveFish, ysnCarcasses, strComments, SHAPE.x AS x,
    SHAPE.y AS y, c.utc_text AS CreationDate, Creator, e.utc_text AS EditDate, Editor,
    d.pacific_text AS dtmDate_Pacific, c.pacific_text AS CreationDate_Pacific,
    e.pacific_text AS EditDate_Pacific
FROM surveys s
LEFT JOIN time_texts d ON d.utc = s.dtmDate
LEFT JOIN time_texts c ON c.utc = s.CreationDate
LEFT JOIN time_texts e ON e.utc = s.EditDate
