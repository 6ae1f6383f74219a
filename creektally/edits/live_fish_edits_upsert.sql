WITH deleted AS (
    SELECT globalid AS survey_id
    FROM survey_edits
    GROUP BY globalid
    HAVING arg_max(edit_type, edit_id) = 'delete'
)
SELECT
    globalid, objectid, parentglobalid, strLiveSpecies, strLiveSex, ysnPairs, intNumRedds,
    strLiveFishRedd, strReddID, SHAPE.x AS x, SHAPE.y AS y, EditDate, edit_id AS last_edit_id
FROM edited_live_fish ANTI JOIN deleted ON survey_id = parentglobalid
