-- Sightings with the number of their visit.
-- uses: zone_sightings
SELECT line, direction, vehicle, position_at, zone,
    count(*) FILTER (
        (zone = prev_zone AND epoch_us(position_at) - epoch_us(prev_at) <= 1800000000) IS NOT TRUE
    ) OVER track AS visit_id
FROM zone_sightings
WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
