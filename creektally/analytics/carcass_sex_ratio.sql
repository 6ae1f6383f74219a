WITH runs AS (
    SELECT
        strStream, survey_year, strCarcassSpecies,
        coalesce(sum(intNewMales), 0)::BIGINT AS males,
        coalesce(sum(intNewFemales), 0)::BIGINT AS females
    FROM finds
    WHERE located AND strCarcassSpecies IS NOT NULL AND intNumCarcasses > 0 AND is_new
        AND strCarcassSex IN ('M', 'F')
    GROUP BY ALL
)
SELECT
    *, females / (males + females) AS female_share,
    sum(females) OVER pooled / sum(males + females) OVER pooled AS regional_share
FROM runs
WINDOW pooled AS (PARTITION BY survey_year, strCarcassSpecies)
