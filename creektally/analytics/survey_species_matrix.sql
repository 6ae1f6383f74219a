SELECT
    v.globalid, v.strStream, v.survey_day,
    sum(if(strLiveSpecies = 'Chum', s.fish, 0))::BIGINT AS chum,
    sum(if(strLiveSpecies = 'Coho', s.fish, 0))::BIGINT AS coho,
    sum(if(strLiveSpecies = 'Chinook', s.fish, 0))::BIGINT AS chinook,
    sum(if(strLiveSpecies = 'Pink', s.fish, 0))::BIGINT AS pink,
    sum(if(strLiveSpecies = 'Steelhead', s.fish, 0))::BIGINT AS steelhead,
    v.fish - chum - coho - chinook - pink - steelhead AS other_species
FROM counted_visits v LEFT JOIN sightings s ON globalid_x = v.globalid
GROUP BY v.globalid, v.strStream, v.survey_day, v.fish
