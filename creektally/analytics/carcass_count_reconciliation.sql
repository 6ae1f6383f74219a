SELECT
    survey_year,
    CASE
        WHEN globalid_x IS NULL THEN 'no_survey'
        WHEN dtmDate IS NULL THEN 'no_date'
        WHEN strCarcassSpecies IS NULL THEN 'no_species'
        WHEN is_recount THEN 'counted_last'
        WHEN is_new AND strCarcassSex IN ('M', 'F', 'J', 'Unk') THEN 'new_by_sex'
        WHEN is_new THEN 'new_without_sex'
        ELSE 'unclassified'
    END AS outcome,
    count(*) AS finds, coalesce(sum(intNumCarcasses), 0)::BIGINT AS carcass_total
FROM classified LEFT JOIN visit_context ON globalid_x = parentglobalid
GROUP BY ALL
