WITH spellings AS (
    SELECT
        strStream, count(*) AS survey_count,
        translate(
            regexp_replace(trim(strStream, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS creek
    FROM surveys
    WHERE strStream IS NOT NULL
    GROUP BY strStream
)
SELECT
    strStream, survey_count,
    first(strStream) OVER (PARTITION BY creek ORDER BY survey_count DESC, strStream)
        AS canonical_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY creek) > 1
