-- Connected areas of cells where buses mostly stand.
-- uses: track_steps
WITH RECURSIVE dense AS (
    SELECT floor(lat * 1000)::int AS y, floor(lon * 1000)::int AS x,
        count(*) FILTER (stands) AS standing,
        sum(lat) FILTER (stands) AS lat_sum,
        sum(lon) FILTER (stands) AS lon_sum
    FROM (SELECT *, step_s <= 300 AND step_m <= 30 AS stands FROM track_steps)
    WHERE vehicle IS NOT NULL
    GROUP BY ALL
    HAVING standing >= 5 AND 2 * standing >= count(*)
),
reached(y, x, to_y, to_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT r.y, r.x, d.y, d.x
    FROM reached r JOIN dense d ON abs(d.y - r.to_y) <= 1 AND abs(d.x - r.to_x) <= 1
)
SELECT area[1] AS cell_y, area[2] AS cell_x, count(*) AS cells,
    sum(d.standing)::bigint AS standing,
    sum(lat_sum) / sum(d.standing) AS lat,
    sum(lon_sum) / sum(d.standing) AS lon
FROM dense d JOIN (SELECT y, x, min([to_y, to_x]) AS area FROM reached GROUP BY ALL) USING (y, x)
GROUP BY area
