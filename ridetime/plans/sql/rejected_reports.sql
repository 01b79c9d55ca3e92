-- The reports that break a rule.
-- uses: reports
SELECT source_file, run_at, line, direction, vehicle, time_text, lat, lon, reason
FROM reports
WHERE reason IS NOT NULL
