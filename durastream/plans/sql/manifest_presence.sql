-- Each distinct manifest entry flagged present when exactly that key is a live object.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.bucket, v.object_key FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
m AS (SELECT DISTINCT manifest_id, bucket, object_key FROM manifest_entries)
SELECT m.manifest_id, m.bucket, m.object_key,
       EXISTS (SELECT 1 FROM live l WHERE l.bucket = m.bucket AND l.object_key = m.object_key) AS present
FROM m
