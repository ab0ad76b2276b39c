-- For each requested key, the live version to delete; blank ids become 'null'.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
r AS (SELECT DISTINCT bucket, object_key FROM manifest_entries)
SELECT l.bucket, l.object_key,
       CASE WHEN l.version_id IS NULL OR trim(l.version_id) = '' THEN 'null' ELSE l.version_id END AS version_id
FROM live l JOIN r USING (bucket, object_key)
