SELECT 'surveys' AS layer, globalid, objectid, Creator, Editor FROM surveys
UNION ALL SELECT 'live_fish', globalid, objectid, Creator, Editor FROM live_fish
UNION ALL SELECT 'carcasses', globalid, objectid, Creator, Editor FROM carcasses
UNION ALL SELECT 'observers', globalid, objectid, Creator, Editor FROM observers
