-- Trips less the time still spent inside the zone at either end.
-- uses: gold_trips
WITH neighbours AS (
    SELECT *,
        lead(distance_m) OVER approach AS next_m,
        lag(distance_m) OVER approach AS prev_m,
        epoch_us(lead(position_at) OVER approach) - epoch_us(position_at) AS next_us,
        epoch_us(position_at) - epoch_us(lag(position_at) OVER approach) AS prev_us
    FROM zone_distances
    WINDOW approach AS (PARTITION BY line, direction, vehicle, zone ORDER BY position_at)
),
ends AS (
    SELECT *,
        if(next_m > distance_m, least((radius_m - distance_m) / (next_m - distance_m), 1), 0)
            * next_us AS leaving_us,
        if(prev_m > distance_m, least((radius_m - distance_m) / (prev_m - distance_m), 1), 0)
            * prev_us AS entering_us
    FROM neighbours
    WHERE distance_m <= radius_m
)
SELECT t.trip, t.line, t.direction, t.vehicle, t.departed_at, t.ride_minutes,
    (epoch_us(arrived_at) - epoch_us(departed_at) - o.leaving_us - d.entering_us) / 60e6
        AS refined_minutes
FROM gold_trips t
JOIN ends o ON o.position_at = t.departed_at AND o.zone = split_part(t.trip, '_', 1)
    AND o.line IS NOT DISTINCT FROM t.line
    AND o.direction IS NOT DISTINCT FROM t.direction
    AND o.vehicle IS NOT DISTINCT FROM t.vehicle
JOIN ends d ON d.position_at = t.arrived_at AND d.zone = split_part(t.trip, '_', 3)
    AND d.line IS NOT DISTINCT FROM t.line
    AND d.direction IS NOT DISTINCT FROM t.direction
    AND d.vehicle IS NOT DISTINCT FROM t.vehicle
