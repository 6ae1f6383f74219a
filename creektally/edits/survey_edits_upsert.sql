SELECT
    globalid, objectid, strStream, dtmDate, dtmManualTimeStart, dtmManualTimeEnd, ysnLiveFish,
    ysnCarcasses, strComments, CreationDate, EditDate, edit_id AS last_edit_id
FROM edited_surveys
