-- The counts of a dry run of the mirror.
-- uses: mirrored_paths
SELECT count(source_bytes) AS seen, count(landed_bytes) AS existing,
    count(*) FILTER (landed_bytes IS NULL) AS pending,
    coalesce(sum(source_bytes) FILTER (landed_bytes IS NULL), 0)::bigint AS pending_bytes
FROM mirrored_paths
