SELECT * EXCLUDE (intNewNumCarcasses)
FROM carcass_sums
WHERE parentglobalid IS NOT NULL AND strCarcassSpecies IS NOT NULL
