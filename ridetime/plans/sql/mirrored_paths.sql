-- Every path of the bucket or the landing folder, with what each side has.
SELECT *
FROM (
    SELECT object_key[len('raw/positions/') + 1:] AS relative_path, content, modified_at,
        octet_length(content) AS source_bytes
    FROM bucket_objects
    WHERE starts_with(object_key, 'raw/positions/')
)
FULL JOIN (
    SELECT file_path[len('/landing/positions/') + 1:] AS relative_path, size_bytes AS landed_bytes
    FROM landed_files
    WHERE starts_with(file_path, '/landing/positions/')
) USING (relative_path)
