SELECT
    globalid, if(is_new AND strCarcassSex IN ('M', 'F', 'J', 'Unk'), newly_dead, 0) AS new_by_sex
FROM classified
