-- What the mirror has to write.
-- uses: mirrored_paths
SELECT relative_path, source_bytes AS size_bytes, sha256(content) AS sha256
FROM mirrored_paths
WHERE landed_bytes IS NULL
