SELECT objectid, dtmDate, CreationDate, EditDate FROM surveys
