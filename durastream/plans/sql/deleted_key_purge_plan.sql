-- Every version of each key whose latest version is a delete marker.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
dead AS (SELECT v.bucket, v.object_key FROM v JOIN top USING (bucket, object_key, version_seq) WHERE v.is_delete_marker)
SELECT v.bucket, v.object_key, v.version_seq,
       CASE WHEN v.version_id IS NULL OR trim(v.version_id) = '' THEN 'null' ELSE v.version_id END AS version_id,
       v.is_delete_marker
FROM v JOIN dead USING (bucket, object_key)
