WITH shifts AS (
    SELECT * FROM crews WHERE located AND span > 0
)
SELECT
    observer_name, a.globalid, survey_day, count(*) AS clashes,
    max(least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute))
        AS max_overlap_minutes
FROM shifts a JOIN shifts b USING (observer_name, survey_day)
WHERE a.strStream <> b.strStream AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
GROUP BY ALL
