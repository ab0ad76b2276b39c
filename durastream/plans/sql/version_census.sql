-- Versions, data versions and delete markers per bucket.
WITH v AS (SELECT DISTINCT bucket, object_key, version_seq, is_delete_marker FROM object_versions)
SELECT bucket, count(*) AS n_versions,
       count(*) FILTER (WHERE NOT is_delete_marker) AS n_data,
       count(*) FILTER (WHERE is_delete_marker) AS n_markers
FROM v GROUP BY bucket
