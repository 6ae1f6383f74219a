SELECT
    timezone('US/Pacific', timezone('UTC', synced_at))::DATE AS sync_day, edit_type,
    count(DISTINCT edit_id) AS edits,
    count(DISTINCT edit_id) FILTER (synced_at > EditDate + INTERVAL 24 HOUR) AS delayed_edits,
    count(DISTINCT edit_id) FILTER (EditDate > synced_at) AS clock_ahead_edits
FROM live_fish_edits
GROUP BY ALL
