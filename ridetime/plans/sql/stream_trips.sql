-- After all corrections the live trips are those of a full rebuild.
-- uses: gold_trips
SELECT * FROM gold_trips
