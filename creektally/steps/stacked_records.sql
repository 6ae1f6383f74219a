SELECT globalid, parentglobalid, strLiveSpecies, intNumRedds FROM live_fish
UNION ALL BY NAME
SELECT globalid, parentglobalid, strCarcassSpecies, intNumCarcasses FROM carcasses
