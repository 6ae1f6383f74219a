SELECT globalid, dtmManualTimeStart, dtmManualTimeEnd, dtmManualTimeTotal FROM visits
