WITH RECURSIVE cells AS (
    SELECT
        floor(x * 2000)::BIGINT AS cell_x, floor(y * 2000)::BIGINT AS cell_y, count(*) AS sightings
    FROM sightings
    WHERE is_redd AND usable
    GROUP BY ALL
),
touching AS (
    SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y
    FROM cells a, range(-1, 2) dx(step), range(-1, 2) dy(step), cells b
    WHERE b.cell_x = a.cell_x + dx.step AND b.cell_y = a.cell_y + dy.step
),
reached(cell_x, cell_y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y]
    FROM touching
    GROUP BY cell_x, cell_y
    HAVING min([next_x, next_y]) = [cell_x, cell_y]
    UNION
    SELECT next_x, next_y, origin FROM reached JOIN touching USING (cell_x, cell_y)
),
grounds AS (
    SELECT cell_x, cell_y, sightings, min(origin)[1] AS ground_x, min(origin)[2] AS ground_y
    FROM cells JOIN reached USING (cell_x, cell_y)
    GROUP BY ALL
)
SELECT
    *, count(*) OVER ground AS ground_cells, sum(sightings) OVER ground::BIGINT AS ground_sightings
FROM grounds
WINDOW ground AS (PARTITION BY ground_x, ground_y)
