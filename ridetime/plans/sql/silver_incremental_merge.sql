-- Merging batch by batch ends where a full rebuild does.
-- uses: silver_positions
SELECT * FROM silver_positions
