WITH records AS (
    SELECT 'live_fish' AS layer, globalid, strStream, x, y, usable FROM sightings
    UNION ALL SELECT 'carcasses', globalid, strStream, x, y, usable FROM finds
),
centres AS (
    SELECT strStream, median(x) AS x, median(y) AS y FROM records WHERE usable GROUP BY strStream
),
measured AS (
    SELECT
        layer, globalid, strStream,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.y - a.y) / 2) ^ 2
            + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2
        ))) AS distance_m
    FROM records a JOIN centres b USING (strStream)
    WHERE usable
)
SELECT layer, globalid, strStream, 'far' AS problem, distance_m
FROM measured
QUALIFY distance_m > greatest(2000, 5 * median(distance_m) OVER (PARTITION BY strStream))
UNION ALL
SELECT layer, globalid, strStream, 'unusable', NULL
FROM records
WHERE NOT usable AND strStream IS NOT NULL
