SELECT
    parentglobalid, string_agg(strLastName, ', ' ORDER BY objectid) AS strLastName,
    count(strLastName) AS value_count
FROM observers
WHERE parentglobalid IS NOT NULL
GROUP BY parentglobalid
