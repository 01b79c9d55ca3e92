-- Paths on which bucket and landing folder differ.
-- uses: mirrored_paths
SELECT relative_path,
    CASE
        WHEN landed_bytes IS NULL THEN 'pending'
        WHEN source_bytes IS NOT NULL THEN 'size_differs'
        WHEN ends_with(relative_path, '.tmp') THEN 'leftover_temp'
        ELSE 'orphan'
    END AS status,
    source_bytes, landed_bytes
FROM mirrored_paths
WHERE source_bytes IS DISTINCT FROM landed_bytes
