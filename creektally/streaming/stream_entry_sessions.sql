WITH marked AS (
    SELECT
        Creator, CreationDate, strLiveSpecies,
        lag(CreationDate) OVER (PARTITION BY Creator ORDER BY CreationDate) + INTERVAL 30 MINUTE
            < CreationDate AS opens
    FROM live_fish
    WHERE Creator IS NOT NULL AND CreationDate IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY Creator ORDER BY CreationDate) AS session_no
    FROM marked
)
SELECT
    Creator, min(CreationDate) AS session_start, max(CreationDate) AS session_end,
    count(*) AS sightings, count(*) - count(strLiveSpecies) AS unnamed_sightings
FROM numbered
GROUP BY Creator, session_no
