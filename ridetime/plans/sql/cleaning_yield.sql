-- Counts before and after cleaning.
-- uses: silver_positions
SELECT
    (SELECT count(*) FROM raw_snapshots) AS snapshots,
    (SELECT count(*) FROM reports) AS raw_positions,
    (SELECT count(*) FROM silver_positions) AS silver_positions
