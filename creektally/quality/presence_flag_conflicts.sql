WITH checks AS (
    SELECT
        globalid, 'live_fish' AS layer, strStream, ysnLiveFish AS flag,
        (SELECT count(*) FROM live_fish WHERE parentglobalid = s.globalid) AS child_rows
    FROM surveys s
    UNION ALL
    SELECT
        globalid, 'carcasses', strStream, ysnCarcasses,
        (SELECT count(*) FROM carcasses WHERE parentglobalid = s.globalid)
    FROM surveys s
)
SELECT
    *,
    CASE flag
        WHEN 'no' THEN 'no_but_recorded' WHEN 'yes' THEN 'yes_but_empty' ELSE 'unconfirmed_zero'
    END AS problem
FROM checks
WHERE (flag IS NOT DISTINCT FROM 'no') = (child_rows > 0)
