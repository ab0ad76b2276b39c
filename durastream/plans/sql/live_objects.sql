-- Each key's latest version unless it is a delete marker (no window, so it checks the aggregate independently).
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2)
SELECT v.bucket, v.object_key, v.version_id, v.version_seq, v.size_bytes, v.modified_at
FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker
