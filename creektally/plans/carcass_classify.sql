SELECT globalid, parentglobalid, COLUMNS('^int') FROM classified
