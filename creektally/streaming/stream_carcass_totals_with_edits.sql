SELECT
    parentglobalid, strCarcassSpecies, count(*) AS finds, sum(dead)::BIGINT AS intNumCarcasses,
    sum(if(is_recount, dead, 0))::BIGINT AS intCountedLast,
    sum(if(is_recount, 0, dead))::BIGINT AS intNewNumCarcasses
FROM (SELECT *, coalesce(intNumCarcasses, 0) AS dead FROM edited_carcasses)
WHERE parentglobalid IS NOT NULL AND strCarcassSpecies IS NOT NULL
GROUP BY ALL
