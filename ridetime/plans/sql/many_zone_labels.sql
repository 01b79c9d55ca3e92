-- Every position held against every zone.
-- uses: silver_positions
SELECT line, direction, vehicle, position_at,
    first(zone ORDER BY priority, zone) AS zone,
    first(distance_m ORDER BY priority, zone) AS distance_m,
    count(*)::int AS zones
FROM (
    SELECT line, direction, vehicle, position_at, zone, priority, radius_m,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(p.lat - z.lat) / 2), 2)
            + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - z.lon) / 2), 2)
        )) AS distance_m
    FROM silver_positions p
    JOIN geo_zones z ON abs(p.lat - z.lat) * 111000 <= z.radius_m
)
WHERE distance_m <= radius_m
GROUP BY 1, 2, 3, 4
