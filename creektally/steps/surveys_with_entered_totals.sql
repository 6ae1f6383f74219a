SELECT
    s.globalid, ysnCarcasses, strCarcassSpecies, count(c.globalid) AS finds,
    if(finds = 0, NULL, coalesce(sum(c.intNumCarcasses), 0))::BIGINT AS intNumCarcasses
FROM surveys s LEFT JOIN carcasses c ON parentglobalid = s.globalid
GROUP BY s.globalid, ysnCarcasses, strCarcassSpecies
