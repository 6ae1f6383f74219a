WITH ruled AS (
    SELECT
        *,
        if(strLiveSex IN ('M', 'F', 'Unk'), 1, 0) AS by_old,
        if(ysnPairs = 'yes', if(strLiveSex = 'Unk', 3, 2), by_old) AS by_new
    FROM sightings
    WHERE dtmDate IS NOT NULL AND new_protocol IS NOT NULL
)
SELECT
    survey_year, strLiveSpecies, count(*) AS sightings, sum(by_old)::BIGINT AS fish_old_rule,
    sum(by_new)::BIGINT AS fish_new_rule, sum(fish)::BIGINT AS fish_reported,
    sum(if(dtmDate >= TIMESTAMP '2021-11-05 07:00:00', by_new, by_old))::BIGINT
        AS fish_by_visit_date
FROM ruled
GROUP BY ALL
