-- Ride times under scaled radii.
-- uses: zone_distances
WITH seen AS (
    SELECT radius_pct, line, direction, vehicle, position_at, min(zone) AS zone
    FROM (SELECT *, unnest([50, 75, 100, 125, 150]) AS radius_pct FROM zone_distances)
    WHERE distance_m <= radius_m * radius_pct / 100
    GROUP BY ALL
),
rides AS (
    SELECT radius_pct, line, lag(zone) OVER track AS origin, zone AS destination,
        epoch_us(position_at) // 1000000 - lag(epoch_us(position_at) // 1000000) OVER track
            AS gap_s,
        ((gap_s + 3) // 6) / 10 AS ride_minutes
    FROM seen
    WINDOW track AS (PARTITION BY radius_pct, line, direction, vehicle ORDER BY position_at)
    QUALIFY origin <> destination AND gap_s BETWEEN 300 AND 7200
)
SELECT radius_pct, origin || '_to_' || destination AS trip,
    count(*) AS trips,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM rides
GROUP BY ALL
