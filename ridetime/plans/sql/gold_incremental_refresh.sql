-- Refreshing batch by batch ends where a full rebuild does.
-- uses: gold_trips
SELECT * FROM gold_trips
