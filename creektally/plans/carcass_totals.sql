SELECT globalid AS globalid_x, s.* EXCLUDE (parentglobalid)
FROM surveys JOIN carcass_sums s ON parentglobalid = globalid
WHERE strCarcassSpecies IS NOT NULL
