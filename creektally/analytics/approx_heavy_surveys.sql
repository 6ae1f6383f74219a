SELECT
    parentglobalid, count(*) AS sightings_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_sightings
FROM live_fish
WHERE parentglobalid IS NOT NULL
GROUP BY parentglobalid
QUALIFY 100 * sightings_estimate >= total_sightings
