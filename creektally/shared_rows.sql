-- Rows that many statements start from. Each rule is applied to single records, after the join.
WITH time_texts AS (
    SELECT
        utc,
        timezone('US/Pacific', timezone('UTC', utc)) AS pacific,
        utc - INTERVAL 7 HOUR = pacific AS is_summer,
        strftime(utc, '%m/%d/%Y %H:%M:%S UTC+0000') AS utc_text,
        strftime(pacific, '%m/%d/%Y %H:%M:%S ') || if(is_summer, 'PDT-0700', 'PST-0800')
            AS pacific_text,
        strftime(pacific, '%Y-%m-%d %H:%M:%S')
            || if(strftime(pacific, '%f') = '000000', '', strftime(pacific, '.%f'))
            || if(is_summer, '-07:00', '-08:00') AS offset_text
    FROM (
        SELECT unnest([dtmDate, CreationDate, EditDate]) AS utc FROM surveys
        UNION SELECT unnest([CreationDate, EditDate]) FROM live_fish
        UNION SELECT unnest([CreationDate, EditDate]) FROM observers
    )
),
clocks AS (
    SELECT
        clock,
        try_cast(split_part(clock, ':', 1) AS BIGINT) * 60
            + try_cast(split_part(clock, ':', 2) AS BIGINT) AS minutes
    FROM (
        SELECT DISTINCT unnest([dtmManualTimeStart, dtmManualTimeTurn, dtmManualTimeEnd]) AS clock
        FROM surveys
    )
    WHERE regexp_full_match(clock, '([0-9]|[01][0-9]|2[0-3]):([0-9]|[0-5][0-9])')
),
visits AS (
    SELECT
        s.*,
        year(dtmDate)::INT AS survey_year,
        timezone('US/Pacific', timezone('UTC', dtmDate))::DATE AS survey_day,
        CreationDate >= TIMESTAMP '2021-11-05 07:00:00' AS new_protocol,
        strStream IS NOT NULL AND dtmDate IS NOT NULL AS located,
        located AND CreationDate IS NOT NULL AS countable,
        opening.minutes AS start_minute,
        turning.minutes AS turn_minute,
        closing.minutes AS end_minute,
        if(dtmDate IS NULL, NULL, end_minute - start_minute) AS span,
        strftime(survey_day, '%m/%d/%Y') AS dtmDate_Pacific,
        coalesce(
            if(span < 0, '-1 days +', '0 days ')
                || strftime(TIMESTAMP '2000-01-02' + to_minutes(span), '%H:%M:%S'),
            'NaT'
        ) AS dtmManualTimeTotal,
        created.pacific_text AS CreationDate_Pacific,
        created.offset_text AS created_with_offset
    FROM surveys s
    LEFT JOIN clocks opening ON opening.clock = dtmManualTimeStart
    LEFT JOIN clocks turning ON turning.clock = dtmManualTimeTurn
    LEFT JOIN clocks closing ON closing.clock = dtmManualTimeEnd
    LEFT JOIN time_texts created ON created.utc = CreationDate
),
visit_context AS (
    SELECT
        globalid AS globalid_x, objectid AS objectid_x, CreationDate AS survey_created, strStream,
        dtmDate, survey_year, survey_day, new_protocol, located, countable, ysnLiveFish,
        ysnCarcasses, dtmDate_Pacific, CreationDate_Pacific, created_with_offset
    FROM visits
),
sightings AS (
    SELECT
        f.*, v.*, f.globalid AS globalid_y, f.SHAPE.x AS x, f.SHAPE.y AS y,
        coalesce(abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0), false) AS usable,
        new_protocol AND ysnPairs = 'yes' AS is_pair,
        new_protocol AND strLiveFishRedd IN ('Live Fish and Redd', 'Redd') AS is_labelled,
        is_labelled OR intNumRedds > 0 AS is_redd,
        CASE WHEN is_labelled THEN 1 ELSE intNumRedds END AS redds,
        CASE WHEN ysnReddBuilding = 'yes' THEN 1 END::BIGINT AS intReddBuilding,
        CASE WHEN is_pair THEN 1 WHEN ysnPairs = 'yes' THEN 0.5 END::DOUBLE AS dblPairs,
        CASE WHEN is_pair OR strLiveSex = 'M' THEN 1 END::BIGINT AS intMales,
        CASE WHEN is_pair OR strLiveSex = 'F' THEN 1 END::BIGINT AS intFemales,
        CASE WHEN strLiveSex = 'Unk' THEN 1 END::BIGINT AS intUnknown,
        CASE
            WHEN is_pair AND strLiveSex = 'Unk' THEN 3
            WHEN is_pair THEN 2
            WHEN strLiveSex IN ('M', 'F', 'Unk') THEN 1
            ELSE 0
        END AS fish,
        nullif(
            translate(
                trim(strReddID, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
            ),
            ''
        ) AS redd_id
    FROM live_fish f JOIN visit_context v ON parentglobalid = globalid_x
),
live_sums AS (
    SELECT
        globalid_x, survey_year, strStream, dtmDate_Pacific, strLiveSpecies,
        coalesce(sum(redds), 0)::BIGINT AS intNumRedds,
        count(intReddBuilding) AS intReddBuilding,
        coalesce(sum(dblPairs), 0) AS dblPairs,
        count(intMales) AS intMales,
        count(intFemales) AS intFemales,
        count(intUnknown) AS intUnknown,
        sum(fish)::BIGINT AS intLiveFish
    FROM sightings
    WHERE new_protocol IS NOT NULL
    GROUP BY ALL
),
counted_visits AS (
    SELECT
        v.*,
        (SELECT coalesce(sum(fish), 0)::BIGINT FROM sightings WHERE globalid_x = v.globalid) AS fish
    FROM visits v
    WHERE countable
),
run_days AS (
    SELECT strStream, survey_year, strLiveSpecies, survey_day, sum(fish)::BIGINT AS fish
    FROM sightings
    WHERE countable AND strLiveSpecies IS NOT NULL AND fish > 0
    GROUP BY ALL
),
classified AS (
    SELECT
        *,
        ysnCountedLast = 'yes' OR ysnCountedLast IS NULL AND strDecomposedFresh = 'Decomposed'
            AS is_recount,
        ysnCountedLast = 'no' OR ysnCountedLast IS NULL AND strDecomposedFresh = 'Fresh' AS is_new,
        if(is_recount, intNumCarcasses, NULL) AS intCountedLast,
        if(is_new AND strCarcassSex = 'M', intNumCarcasses, NULL) AS intNewMales,
        if(is_new AND strCarcassSex = 'F', intNumCarcasses, NULL) AS intNewFemales,
        if(is_new AND strCarcassSex = 'J', intNumCarcasses, NULL) AS intNewJuveniles,
        if(is_new AND strCarcassSex = 'Unk', intNumCarcasses, NULL) AS intNewUnknown,
        if(is_recount, 0, coalesce(intNumCarcasses, 0)) AS newly_dead
    FROM carcasses
),
finds AS (
    SELECT
        c.*, v.*, c.globalid AS globalid_y, c.SHAPE.x AS x, c.SHAPE.y AS y,
        coalesce(abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0), false) AS usable
    FROM classified c JOIN visit_context v ON parentglobalid = globalid_x
),
carcass_sums AS (
    SELECT
        parentglobalid, strCarcassSpecies,
        coalesce(sum(COLUMNS('^int')), 0)::BIGINT,
        sum(newly_dead)::BIGINT AS intNewNumCarcasses
    FROM classified
    GROUP BY parentglobalid, strCarcassSpecies
),
named AS (
    SELECT
        *,
        translate(parentglobalid, '{}', '') AS survey_id,
        regexp_replace(strFirstName, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS first_part,
        regexp_replace(strLastName, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS last_part,
        translate(first_part || ' ' || last_part, '{}', '') AS observer_name
    FROM observers
),
rosters AS (
    SELECT
        survey_id,
        string_agg(observer_name, ', ' ORDER BY objectid) AS strFullName,
        count(observer_name) AS observer_count
    FROM named
    WHERE survey_id IS NOT NULL
    GROUP BY survey_id
),
rostered AS (
    SELECT * FROM visits LEFT JOIN rosters ON survey_id = globalid
),
crews AS (
    SELECT observer_name, v.*
    FROM (SELECT DISTINCT survey_id, observer_name FROM named WHERE observer_name IS NOT NULL)
    JOIN visits v ON survey_id = globalid
),
feature_lines AS (
    SELECT
        line_no, layer,
        if(json_valid(feature_json), feature_json, '{}')::JSON AS feature,
        json_extract(feature, '$.attributes') AS attrs,
        layer IN ('surveys', 'live_fish', 'carcasses', 'observers')
            AND json_type(attrs, '$.globalid') IS NOT DISTINCT FROM 'VARCHAR' AS is_good
    FROM service_features
),
good_features AS (
    SELECT
        line_no, layer, attrs,
        json_extract_string(attrs, '$.globalid') AS globalid,
        if(layer = 'surveys', NULL, json_extract_string(attrs, '$.parentglobalid'))
            AS parentglobalid,
        [
            if(
                json_type(attrs, '$.' || field) IN ('BIGINT', 'UBIGINT'),
                try_cast(json_extract_string(attrs, '$.' || field) AS BIGINT),
                NULL
            )
            FOR field IN
            ['objectid', 'intNumRedds', 'intNumCarcasses', 'dtmDate', 'CreationDate', 'EditDate']
        ] AS integers,
        integers[1] AS objectid,
        CASE layer WHEN 'live_fish' THEN integers[2] WHEN 'carcasses' THEN integers[3] END
            AS quantity,
        if(layer = 'surveys', epoch_ms(integers[4]), NULL) AS dtmDate,
        epoch_ms(integers[5]) AS CreationDate,
        epoch_ms(integers[6]) AS EditDate,
        if(layer = 'observers', NULL, json_extract(feature, '$.geometry')) AS point,
        try_cast(json_extract_string(point, '$.x') AS DOUBLE) AS x,
        try_cast(json_extract_string(point, '$.y') AS DOUBLE) AS y
    FROM feature_lines
    WHERE is_good
),
current_features AS (
    SELECT *, count(*) OVER (PARTITION BY layer, globalid) AS deliveries
    FROM good_features
    QUALIFY line_no = max(line_no) OVER (PARTITION BY layer, globalid)
),
edited_surveys AS (
    SELECT * FROM (FROM surveys UNION ALL BY NAME FROM survey_edits)
    QUALIFY row_number() OVER (PARTITION BY globalid ORDER BY edit_id DESC NULLS LAST) = 1
        AND edit_type IS DISTINCT FROM 'delete'
),
edited_live_fish AS (
    SELECT * FROM (FROM live_fish UNION ALL BY NAME FROM live_fish_edits)
    QUALIFY row_number() OVER (PARTITION BY globalid ORDER BY edit_id DESC NULLS LAST) = 1
        AND edit_type IS DISTINCT FROM 'delete'
),
edited_carcasses AS (
    SELECT
        *,
        ysnCountedLast = 'yes' OR ysnCountedLast IS NULL AND strDecomposedFresh = 'Decomposed'
            AS is_recount
    FROM (FROM carcasses UNION ALL BY NAME FROM carcass_edits)
    QUALIFY row_number() OVER (PARTITION BY globalid ORDER BY edit_id DESC NULLS LAST) = 1
        AND edit_type IS DISTINCT FROM 'delete'
)
