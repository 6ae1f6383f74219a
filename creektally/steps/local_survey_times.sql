SELECT
    globalid, dtmDate, CreationDate, EditDate,
    timezone('US/Pacific', timezone('UTC', COLUMNS('.*Date$'))) AS "\0_Pacific"
FROM surveys
