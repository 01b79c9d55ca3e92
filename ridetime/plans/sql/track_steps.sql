-- Each position with the step that led to it.
-- uses: silver_positions
SELECT *,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(lat - prev_lat) / 2), 2)
        + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)
    )) AS step_m,
    (epoch_us(position_at) - epoch_us(prev_at)) / 1e6 AS step_s,
    step_m / step_s * 3.6 AS step_kmh
FROM (
    SELECT line, direction, vehicle, position_at, lat, lon,
        lag(position_at) OVER track AS prev_at,
        lag(lat) OVER track AS prev_lat,
        lag(lon) OVER track AS prev_lon
    FROM silver_positions
    WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
)
