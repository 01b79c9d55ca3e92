-- The latest position of each track and minute.
-- uses: silver_positions
SELECT line, direction, vehicle,
    to_timestamp(epoch_us(position_at) // 60000000 * 60) AS minute_at,
    max(position_at) AS position_at,
    arg_max(lat, position_at) AS lat,
    arg_max(lon, position_at) AS lon,
    count(*) AS positions
FROM silver_positions
GROUP BY 1, 2, 3, 4
