SELECT
    globalid_x, strStream, dtmDate_Pacific, ysnCarcasses, globalid_y, strCarcassSpecies,
    strCarcassSex, strDecomposedFresh, intNumCarcasses, ysnCountedLast, x, y, CreationDate_Pacific
FROM finds
WHERE survey_year = 2021
