WITH ranked AS (
    SELECT
        survey_year, strLiveSpecies,
        row_number() OVER (
            PARTITION BY survey_year, strLiveSpecies ORDER BY sum(fish) DESC, strStream
        ) AS creek_rank,
        strStream, sum(fish)::BIGINT AS live_total
    FROM run_days
    GROUP BY survey_year, strLiveSpecies, strStream
),
walked AS (
    SELECT DISTINCT strStream, survey_year FROM visits WHERE countable
)
SELECT
    r.*, if(w.strStream IS NULL, NULL, coalesce(p.live_total, 0)) AS previous_total,
    p.creek_rank AS previous_rank
FROM ranked r
LEFT JOIN walked w ON w.strStream = r.strStream AND w.survey_year = r.survey_year - 1
LEFT JOIN ranked p
    ON p.strStream = r.strStream AND p.survey_year = r.survey_year - 1
    AND p.strLiveSpecies = r.strLiveSpecies
WHERE r.creek_rank <= 10
