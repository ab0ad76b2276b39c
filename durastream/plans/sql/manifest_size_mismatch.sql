-- Manifest entries whose live object differs in size or etag.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
e AS (SELECT DISTINCT manifest_id, bucket, object_key, expected_size, expected_etag FROM manifest_entries),
j AS (SELECT e.*, l.size_bytes AS actual_size,
             CASE WHEN e.expected_size IS NULL THEN NULL ELSE e.expected_size = l.size_bytes END AS size_ok,
             CASE WHEN e.expected_etag IS NULL THEN NULL ELSE coalesce(e.expected_etag = l.etag, false) END AS etag_ok
      FROM e JOIN live l USING (bucket, object_key))
SELECT manifest_id, bucket, object_key, expected_size, actual_size, size_ok, etag_ok FROM j
WHERE size_ok = false OR etag_ok = false
