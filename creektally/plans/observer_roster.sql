SELECT survey_id AS parentglobalid, strFullName, observer_count FROM rosters
