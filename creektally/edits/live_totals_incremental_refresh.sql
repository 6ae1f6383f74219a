SELECT
    s.globalid AS globalid_x, strLiveSpecies, count(*) AS sightings,
    sum(
        CASE
            WHEN s.CreationDate >= TIMESTAMP '2021-11-05 07:00:00' AND ysnPairs = 'yes'
                THEN if(strLiveSex = 'Unk', 3, 2)
            ELSE if(strLiveSex IN ('M', 'F', 'Unk'), 1, 0)
        END
    )::BIGINT AS intLiveFish
FROM edited_surveys s JOIN edited_live_fish ON parentglobalid = s.globalid
WHERE s.CreationDate IS NOT NULL
GROUP BY ALL
