SELECT strStream, dtmDate_Pacific, objectid, globalid
FROM visits
WHERE dtmDate IS NOT NULL
ORDER BY ALL NULLS LAST
