-- Ride times under slower polling.
-- uses: valid_reports, ride_zones
WITH kept AS (
    SELECT *
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS interval_minutes FROM valid_reports)
    WHERE (epoch_us(run_at) // 60000000) % interval_minutes = 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY interval_minutes, line, direction, vehicle, position_at
        ORDER BY run_at, lat, lon
    )
),
seen AS (
    SELECT interval_minutes, line, direction, vehicle, position_at, min(zone) AS zone
    FROM kept p
    JOIN ride_zones z ON z.radius_m >= 2 * 6371000 * asin(sqrt(
        pow(sin(radians(p.lat - z.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - z.lon) / 2), 2)
    ))
    GROUP BY ALL
),
rides AS (
    SELECT interval_minutes, line, lag(zone) OVER track AS origin, zone AS destination,
        epoch_us(position_at) // 1000000 - lag(epoch_us(position_at) // 1000000) OVER track
            AS gap_s,
        ((gap_s + 3) // 6) / 10 AS ride_minutes
    FROM seen
    WINDOW track AS (PARTITION BY interval_minutes, line, direction, vehicle ORDER BY position_at)
    QUALIFY origin <> destination AND gap_s BETWEEN 300 AND 7200
)
SELECT interval_minutes, origin || '_to_' || destination AS trip,
    count(*) AS trips,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM rides
GROUP BY ALL
