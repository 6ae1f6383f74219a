WITH records AS (
    SELECT 'live_fish' AS layer, globalid, parentglobalid, parentglobalid AS link FROM live_fish
    UNION ALL SELECT 'carcasses', globalid, parentglobalid, parentglobalid FROM carcasses
    UNION ALL SELECT 'observers', globalid, parentglobalid, survey_id FROM named
),
orphans AS (
    SELECT
        r.*,
        (
            SELECT min(s.globalid)
            FROM surveys s
            WHERE
                translate(s.globalid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ{}', 'abcdefghijklmnopqrstuvwxyz')
                = translate(r.link, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ{}', 'abcdefghijklmnopqrstuvwxyz')
        ) AS likely_survey
    FROM records r ANTI JOIN surveys ON surveys.globalid = link
)
SELECT
    layer, globalid, parentglobalid,
    CASE
        WHEN parentglobalid IS NULL THEN 'null_parent'
        WHEN likely_survey IS NULL THEN 'unknown_parent'
        ELSE 'misspelled'
    END AS reason,
    likely_survey
FROM orphans
