SELECT parentglobalid, strLiveSpecies, coalesce(sum(intNumRedds), 0)::BIGINT AS intNumRedds
FROM live_fish
GROUP BY ALL
