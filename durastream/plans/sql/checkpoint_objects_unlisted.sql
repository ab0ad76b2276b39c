-- Checkpoint log files that are not live objects in the listing.
WITH logs AS (SELECT DISTINCT bucket, file_key FROM checkpoint_files),
v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
latest AS (SELECT v.bucket, v.object_key, v.is_delete_marker FROM v JOIN top USING (bucket, object_key, version_seq))
SELECT g.bucket, g.file_key, coalesce(t.is_delete_marker, false) AS latest_is_marker
FROM logs g LEFT JOIN latest t ON t.bucket = g.bucket AND t.object_key = g.file_key
WHERE t.is_delete_marker IS NULL OR t.is_delete_marker
