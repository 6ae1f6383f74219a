SELECT
    globalid_y, globalid_x, strStream, strLiveSpecies, if(new_protocol, 'new', 'old') AS protocol,
    (epoch_us(CreationDate) - epoch_us(survey_created)) // 1000 AS lag_ms
FROM sightings
WHERE CreationDate BETWEEN survey_created - INTERVAL 24 HOUR AND survey_created + INTERVAL 24 HOUR
