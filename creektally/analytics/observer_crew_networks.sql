WITH RECURSIVE members AS (
    SELECT globalid, observer_name FROM crews WHERE trim(observer_name, ' ') <> ''
),
together AS (
    SELECT globalid, a.observer_name, b.observer_name AS partner
    FROM members a JOIN members b USING (globalid)
),
people AS (
    SELECT
        observer_name, count(DISTINCT globalid) AS survey_count,
        count(DISTINCT partner) - 1 AS partners, min(partner) = observer_name AS may_lead
    FROM together
    GROUP BY observer_name
),
reached(observer_name, origin) AS (
    SELECT observer_name, observer_name FROM people WHERE may_lead
    UNION
    SELECT partner, origin FROM reached JOIN together USING (observer_name) WHERE partner > origin
),
networks AS (
    SELECT observer_name, survey_count, partners, min(origin) AS network_id
    FROM people JOIN reached USING (observer_name)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM networks
