SELECT globalid, strStream, dtmDate FROM surveys WHERE year(dtmDate) = 2021
