-- Positions reached and left at more than 120 km/h.
-- uses: track_steps
SELECT line, direction, vehicle, position_at, lat, lon,
    step_kmh AS speed_in_kmh, lead(step_kmh) OVER track AS speed_out_kmh
FROM track_steps
WHERE vehicle IS NOT NULL
WINDOW track AS (PARTITION BY line, direction, vehicle ORDER BY position_at)
QUALIFY speed_in_kmh > 120 AND speed_out_kmh > 120
