SELECT globalid, epoch_ms(CreationDate) AS CreationDate, epoch_ms(EditDate) AS EditDate
FROM carcasses
