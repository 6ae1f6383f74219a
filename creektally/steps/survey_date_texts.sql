SELECT globalid, dtmDate, dtmDate_Pacific FROM visits
