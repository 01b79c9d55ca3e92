-- Distinct vehicles per zone and quarter of an hour.
-- uses: valid_reports
SELECT zone, to_timestamp(epoch_us(position_at) // 900000000 * 900) AS window_start,
    count(DISTINCT vehicle) AS vehicles
FROM valid_reports p
JOIN geo_zones z ON abs(p.lat - z.lat) * 111000 <= z.radius_m
WHERE vehicle IS NOT NULL AND z.radius_m >= 2 * 6371000 * asin(sqrt(
    pow(sin(radians(p.lat - z.lat) / 2), 2)
    + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - z.lon) / 2), 2)
))
GROUP BY ALL
