WITH live AS (
    SELECT
        globalid_x AS globalid, count(*) AS live_rows, count_if(new_protocol) AS csv_rows,
        sum(fish) FILTER (new_protocol IS NOT NULL) AS live_total
    FROM sightings
    GROUP BY ALL
),
dead AS (
    SELECT
        globalid_x AS globalid, count(*) AS carcass_rows,
        sum(intNumCarcasses) FILTER (strCarcassSpecies IS NOT NULL) AS carcass_total
    FROM finds
    GROUP BY ALL
)
SELECT
    globalid, strStream, dtmDate_Pacific, strFullName, dtmManualTimeTotal,
    coalesce(live_rows, 0) AS live_rows,
    coalesce(carcass_rows, 0) AS carcass_rows,
    coalesce(csv_rows, 0)::BIGINT AS csv_rows,
    coalesce(live_total, 0)::BIGINT AS live_total,
    coalesce(carcass_total, 0)::BIGINT AS carcass_total
FROM rostered LEFT JOIN live USING (globalid) LEFT JOIN dead USING (globalid)
WHERE survey_year = 2024
