-- Positions whose copies name different places.
-- uses: silver_positions
SELECT r.line, r.direction, r.vehicle, r.position_at,
    count(*) AS copies,
    count(DISTINCT (r.lat, r.lon)) AS places,
    max(2 * 6371000 * asin(sqrt(
        pow(sin(radians(r.lat - k.lat) / 2), 2)
        + cos(radians(k.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - k.lon) / 2), 2)
    ))) AS max_offset_m
FROM valid_reports r
JOIN silver_positions k ON r.position_at = k.position_at
    AND r.line IS NOT DISTINCT FROM k.line
    AND r.direction IS NOT DISTINCT FROM k.direction
    AND r.vehicle IS NOT DISTINCT FROM k.vehicle
GROUP BY ALL
HAVING places > 1
