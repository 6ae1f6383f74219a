SELECT
    parentglobalid, strCarcassSpecies, sum(intNumCarcasses)::BIGINT AS found,
    sum(intCountedLast)::BIGINT AS recounted, found - recounted AS remaining
FROM classified
GROUP BY parentglobalid, strCarcassSpecies
