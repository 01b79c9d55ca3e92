-- The last position of each vehicle.
-- uses: silver_positions
SELECT vehicle, line, direction, position_at, lat, lon
FROM silver_positions
WHERE vehicle IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle ORDER BY position_at DESC, line NULLS FIRST, direction NULLS FIRST
)
