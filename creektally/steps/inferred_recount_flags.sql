SELECT
    globalid, strDecomposedFresh,
    CASE WHEN is_recount THEN 'yes' WHEN is_new THEN 'no' ELSE c.ysnCountedLast END
        AS ysnCountedLast,
    CASE WHEN c.ysnCountedLast IS NULL THEN if(is_recount OR is_new, 'filled', 'open') END AS gap
FROM classified c
