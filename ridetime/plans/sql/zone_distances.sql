-- Each position's distance to the centres of home and the park.
-- uses: silver_positions, ride_zones
SELECT line, direction, vehicle, position_at, z.zone, z.radius_m,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(p.lat - z.lat) / 2), 2)
        + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - z.lon) / 2), 2)
    )) AS distance_m
FROM silver_positions p, ride_zones z
