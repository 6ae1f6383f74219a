SELECT
    objectid, translate(COLUMNS('globalid|Name'), '{}', ''), CreationDate,
    translate(Creator, '{}', '') AS Creator, EditDate, translate(Editor, '{}', '') AS Editor
FROM observers
