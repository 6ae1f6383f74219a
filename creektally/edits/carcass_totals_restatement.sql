WITH sides AS (
    SELECT strStream, survey_year, strCarcassSpecies, newly_dead AS earlier, 0 AS later FROM finds
    UNION ALL
    SELECT
        strStream, year(dtmDate)::INT, strCarcassSpecies, 0,
        if(is_recount, 0, coalesce(intNumCarcasses, 0))
    FROM edited_surveys s JOIN edited_carcasses ON parentglobalid = s.globalid
)
SELECT
    strStream, survey_year, strCarcassSpecies, sum(earlier)::BIGINT AS new_before,
    sum(later)::BIGINT AS new_after, sum(later - earlier)::BIGINT AS difference
FROM sides
WHERE strStream IS NOT NULL AND survey_year IS NOT NULL AND strCarcassSpecies IS NOT NULL
GROUP BY ALL
HAVING difference <> 0
