-- The cheapest chain of each length between two zones, then the best of those.
-- uses: zone_pair_ride_stats
WITH RECURSIVE leg AS MATERIALIZED (
    SELECT origin, destination, (p50_minutes * 10)::bigint AS tenths FROM zone_pair_ride_stats
),
chain(origin, destination, legs, tenths) AS (
    SELECT origin, destination, 1, tenths FROM leg
    UNION ALL
    SELECT c.origin, l.destination, c.legs + 1, min(c.tenths + l.tenths)
    FROM chain c JOIN leg l ON l.origin = c.destination
    WHERE c.legs < (SELECT count(DISTINCT origin) FROM leg)
    GROUP BY ALL
)
SELECT origin, destination, tenths / 10 AS minutes, legs
FROM chain
WHERE origin <> destination
QUALIFY 1 = row_number() OVER (PARTITION BY origin, destination ORDER BY tenths, legs)
