-- The positions along each trip, and those of its bus on other tracks.
-- uses: gold_trips, track_steps
SELECT t.trip, t.line, t.direction, t.vehicle, t.departed_at,
    count(*) FILTER (s.own) + 1 AS positions,
    max(epoch_us(position_at) // 1000000 - epoch_us(prev_at) // 1000000) FILTER (s.own)
        AS longest_gap_s,
    sum(step_m) FILTER (s.own) / 1000 AS path_km,
    if(t.vehicle IS NULL, NULL, count(*) FILTER (NOT s.own AND position_at < t.arrived_at))
        AS positions_elsewhere
FROM gold_trips t, LATERAL (
    SELECT position_at, prev_at, step_m,
        (p.line IS NOT DISTINCT FROM t.line) AND (p.direction IS NOT DISTINCT FROM t.direction)
            AS own
    FROM track_steps p
    WHERE p.vehicle IS NOT DISTINCT FROM t.vehicle
        AND position_at > t.departed_at AND position_at <= t.arrived_at
) s
GROUP BY 1, 2, 3, 4, 5
