-- Positions in a zone, each with the track's previous one.
-- uses: zone_distances
SELECT *, lag(zone) OVER track AS prev_zone, lag(position_at) OVER track AS prev_at
FROM (
    SELECT line, direction, vehicle, position_at, min(zone) AS zone
    FROM zone_distances
    WHERE distance_m <= radius_m
    GROUP BY ALL
)
WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
