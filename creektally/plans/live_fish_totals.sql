SELECT * EXCLUDE (survey_year, strStream, dtmDate_Pacific) FROM live_sums
