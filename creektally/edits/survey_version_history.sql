WITH changes AS (
    SELECT *, lead(synced_at) OVER (PARTITION BY globalid ORDER BY edit_id NULLS FIRST) AS valid_to
    FROM (FROM surveys UNION ALL BY NAME SELECT DISTINCT * FROM survey_edits)
)
SELECT
    globalid,
    row_number() OVER (PARTITION BY globalid ORDER BY edit_id NULLS FIRST)::INT AS version_no,
    edit_id, synced_at AS valid_from, valid_to, valid_to IS NULL AS is_current, strStream, dtmDate,
    ysnLiveFish, ysnCarcasses
FROM changes
WHERE edit_type IS DISTINCT FROM 'delete'
