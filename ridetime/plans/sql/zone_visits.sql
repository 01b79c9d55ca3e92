-- One row per visit.
-- uses: visit_sightings
SELECT line, direction, vehicle, visit_id, zone,
    min(position_at) AS entered_at, max(position_at) AS left_at, count(*) AS sightings
FROM visit_sightings
GROUP BY ALL
