-- The reports that break no rule, copies included.
-- uses: reports
SELECT line, direction, line_code, vehicle, accessible, position_at, lat, lon, run_at, source_file
FROM reports
WHERE reason IS NULL
