SELECT globalid_x, strStream, dtmDate_Pacific, s.* EXCLUDE (parentglobalid)
FROM visit_context JOIN carcass_sums s ON parentglobalid = globalid_x
WHERE survey_year = 2021
