-- Buses per line and hour.
-- uses: silver_positions
SELECT line, to_timestamp(epoch_us(position_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS positions,
    count(*) - count(vehicle) AS unidentified,
    count(DISTINCT vehicle) AS vehicles,
    count(DISTINCT vehicle) FILTER (accessible) AS accessible_vehicles,
    accessible_vehicles / nullif(vehicles, 0) AS accessible_share
FROM silver_positions
GROUP BY 1, 2
