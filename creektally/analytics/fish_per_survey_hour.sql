SELECT
    survey_year, strViewingConditions, strStreamFlow, count(*) AS survey_count,
    sum(span)::BIGINT AS total_minutes, sum(fish)::BIGINT AS live_total,
    60 * sum(fish) / sum(span) AS fish_per_hour
FROM counted_visits
WHERE span > 0
GROUP BY ALL
