SELECT
    globalid, dtmManualTimeStart, dtmManualTimeEnd,
    survey_day + to_minutes(start_minute) AS started, survey_day + to_minutes(end_minute) AS ended
FROM visits
