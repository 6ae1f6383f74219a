SELECT
    objectid, globalid, strFirstName, strLastName, parentglobalid, CreationDate, Creator, EditDate,
    Editor
FROM observers
