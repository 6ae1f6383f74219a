SELECT
    line_no, layer, 'loaded' AS status, globalid, objectid, parentglobalid,
    json_extract_string(
        attrs,
        CASE layer
            WHEN 'surveys' THEN '$.strStream'
            WHEN 'live_fish' THEN '$.strLiveSpecies'
            WHEN 'carcasses' THEN '$.strCarcassSpecies'
            ELSE '$.strLastName'
        END
    ) AS subject,
    quantity, dtmDate, CreationDate, x, y
FROM current_features
UNION ALL BY NAME
SELECT line_no, layer, 'bad' AS status FROM feature_lines WHERE NOT is_good
