SELECT
    globalid, d.utc_text AS dtmDate, c.utc_text AS CreationDate, e.utc_text AS EditDate,
    d.pacific_text AS dtmDate_Pacific, c.pacific_text AS CreationDate_Pacific,
    e.pacific_text AS EditDate_Pacific
FROM surveys s
LEFT JOIN time_texts d ON d.utc = s.dtmDate
LEFT JOIN time_texts c ON c.utc = s.CreationDate
LEFT JOIN time_texts e ON e.utc = s.EditDate
