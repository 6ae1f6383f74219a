SELECT
    globalid, parentglobalid, first(globalid) OVER same AS original_id,
    row_number() OVER same AS copy_no
FROM (SELECT *, SHAPE.x AS x, SHAPE.y AS y FROM live_fish)
WHERE parentglobalid IS NOT NULL AND abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0)
WINDOW same AS (
    PARTITION BY
        parentglobalid, x, y, strLiveSpecies, strLiveSex, ysnPairs, ysnReddBuilding, intNumRedds,
        strLiveFishRedd, strReddID
    ORDER BY objectid, globalid
)
QUALIFY copy_no > 1
