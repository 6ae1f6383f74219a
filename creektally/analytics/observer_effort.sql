SELECT
    observer_name, survey_year, count(*) AS survey_count, count(DISTINCT strStream) AS creek_count,
    count(DISTINCT survey_day) AS field_days, sum(if(span > 0, span, 0))::BIGINT AS total_minutes,
    sum(if(span > 0, 0, 1))::BIGINT AS untimed_surveys
FROM crews
WHERE dtmDate IS NOT NULL
GROUP BY ALL
