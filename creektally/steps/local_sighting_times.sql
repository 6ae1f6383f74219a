SELECT globalid, CreationDate, pacific AS CreationDate_Pacific
FROM live_fish LEFT JOIN time_texts ON utc = CreationDate
