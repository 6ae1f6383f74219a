SELECT globalid, CreationDate, if(new_protocol, 'new', 'old') AS protocol
FROM visits
WHERE CreationDate IS NOT NULL
