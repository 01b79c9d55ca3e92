-- The first valid copy of each position.
-- uses: valid_reports
SELECT *
FROM valid_reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY line, direction, vehicle, position_at
    ORDER BY run_at, lat, lon, line_code NULLS FIRST, accessible NULLS FIRST, source_file
)
