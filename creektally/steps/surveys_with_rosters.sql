SELECT globalid, strStream, strFullName, observer_count FROM rostered
