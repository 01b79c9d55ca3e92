-- Rides during which the line or direction changed.
-- uses: zone_sightings
WITH timeline AS (
    SELECT * FROM zone_sightings
    WHERE vehicle IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle, position_at ORDER BY line NULLS FIRST, direction NULLS FIRST
    )
),
pairs AS (
    SELECT a, lead(a) OVER (PARTITION BY vehicle ORDER BY position_at) AS b FROM timeline a
)
SELECT a.zone || '_to_' || b.zone AS trip, a.vehicle,
    a.position_at AS departed_at, b.position_at AS arrived_at,
    ((gap_s + 3) // 6) / 10 AS ride_minutes,
    a.line AS from_line, a.direction AS from_direction,
    b.line AS to_line, b.direction AS to_direction
FROM (
    SELECT *, epoch_us(b.position_at) // 1000000 - epoch_us(a.position_at) // 1000000 AS gap_s
    FROM pairs
)
WHERE a.zone <> b.zone AND gap_s BETWEEN 300 AND 7200
    AND ((a.line IS DISTINCT FROM b.line) OR (a.direction IS DISTINCT FROM b.direction))
