-- When each data version of each key was the current one.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
n AS (SELECT *, lead(modified_at) OVER (PARTITION BY bucket, object_key ORDER BY version_seq) AS valid_to,
             lead(version_seq) OVER (PARTITION BY bucket, object_key ORDER BY version_seq) AS next_seq FROM v)
SELECT bucket, object_key, version_seq, size_bytes, modified_at AS valid_from, valid_to, next_seq IS NULL AS is_current
FROM n WHERE NOT is_delete_marker
