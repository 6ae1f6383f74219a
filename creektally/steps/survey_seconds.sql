SELECT globalid, dtmManualTimeStart, dtmManualTimeEnd, 60 * span AS seconds FROM visits
