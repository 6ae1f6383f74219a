-- Each wall time is tried with both offsets. It names an instant if exactly one of them fits.
WITH walls AS (
    SELECT DISTINCT survey_day + to_minutes(unnest([start_minute, turn_minute, end_minute])) AS wall
    FROM visits
),
instants AS (
    SELECT wall, min(utc) AS utc
    FROM (SELECT wall, wall + to_hours(unnest([7, 8])) AS utc FROM walls)
    WHERE timezone('US/Pacific', timezone('UTC', utc)) = wall
    GROUP BY wall
    HAVING count(*) = 1
)
SELECT
    globalid, survey_day, a.utc AS start_utc, b.utc AS turn_utc, c.utc AS end_utc,
    span AS wall_minutes, date_diff('minute', a.utc, c.utc) AS elapsed_minutes
FROM visits
LEFT JOIN instants a ON a.wall = survey_day + to_minutes(start_minute)
LEFT JOIN instants b ON b.wall = survey_day + to_minutes(turn_minute)
LEFT JOIN instants c ON c.wall = survey_day + to_minutes(end_minute)
