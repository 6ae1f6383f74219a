SELECT
    globalid, objectid, parentglobalid,
    attrs ->> 'strLiveSpecies' AS strLiveSpecies, attrs ->> 'strLiveSex' AS strLiveSex,
    attrs ->> 'ysnPairs' AS ysnPairs, attrs ->> 'ysnReddBuilding' AS ysnReddBuilding,
    quantity AS intNumRedds, attrs ->> 'strLiveFishRedd' AS strLiveFishRedd,
    attrs ->> 'strReddID' AS strReddID, x, y, CreationDate, attrs ->> 'Creator' AS Creator,
    EditDate, attrs ->> 'Editor' AS Editor, line_no
FROM good_features
WHERE layer = 'live_fish'
