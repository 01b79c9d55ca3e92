-- Objects that haven't landed.
-- uses: mirrored_paths
SELECT relative_path, source_bytes AS size_bytes, modified_at
FROM mirrored_paths
WHERE landed_bytes IS NULL
