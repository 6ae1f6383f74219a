SELECT
    globalid,
    first(globalid) OVER (same ORDER BY objectid, globalid) AS original_id,
    count(*) OVER same AS copies,
    (SELECT count(*) FROM live_fish WHERE parentglobalid = s.globalid) AS live_rows,
    (SELECT count(*) FROM carcasses WHERE parentglobalid = s.globalid) AS carcass_rows
FROM visits s
WHERE located
WINDOW same AS (PARTITION BY strStream, dtmDate, dtmManualTimeStart, dtmManualTimeEnd, Creator)
QUALIFY copies > 1
