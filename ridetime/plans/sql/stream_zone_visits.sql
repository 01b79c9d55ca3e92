-- After all revisions the live visits are those of a full rebuild.
-- uses: zone_visits
SELECT * EXCLUDE (visit_id) FROM zone_visits
