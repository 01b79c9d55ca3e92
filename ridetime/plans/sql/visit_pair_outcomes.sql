-- Each visit with the next, and what the pair amounts to.
-- uses: zone_visits
SELECT v.line, v.direction, v.vehicle, v.visit_id, v.zone, v.left_at,
    n.zone AS next_zone,
    n.entered_at AS next_entered_at,
    epoch_us(n.entered_at) // 1000000 - epoch_us(v.left_at) // 1000000 AS gap_s,
    CASE
        WHEN n.zone IS NULL THEN 'last_visit'
        WHEN n.zone = v.zone THEN 'same_zone'
        WHEN gap_s < 300 THEN 'too_short'
        WHEN gap_s > 7200 THEN 'too_long'
        ELSE 'trip'
    END AS outcome
FROM zone_visits v
LEFT JOIN zone_visits n ON n.visit_id = v.visit_id + 1
    AND n.line IS NOT DISTINCT FROM v.line
    AND n.direction IS NOT DISTINCT FROM v.direction
    AND n.vehicle IS NOT DISTINCT FROM v.vehicle
