-- Ride times between zones visited in turn.
-- uses: many_zone_labels
WITH rides AS (
    SELECT line, lag(zone) OVER track AS origin, zone AS destination,
        epoch_us(position_at) // 1000000 - lag(epoch_us(position_at) // 1000000) OVER track
            AS gap_s,
        ((gap_s + 3) // 6) / 10 AS ride_minutes
    FROM many_zone_labels
    WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
    QUALIFY origin <> destination AND gap_s BETWEEN 300 AND 7200
)
SELECT origin, destination, count(*) AS trips, count(DISTINCT line) AS distinct_lines,
    quantile_disc(ride_minutes, 0.5) AS p50_minutes,
    quantile_disc(ride_minutes, 0.9) AS p90_minutes
FROM rides
GROUP BY ALL
