-- Per bucket: versions that are not live objects, split into markers and superseded data.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS top_seq FROM v GROUP BY 1, 2),
f AS (SELECT v.*, (v.version_seq = top.top_seq AND NOT v.is_delete_marker) AS is_live FROM v JOIN top USING (bucket, object_key))
SELECT bucket, count(*) FILTER (WHERE NOT is_live) AS n_excess,
       count(*) FILTER (WHERE is_delete_marker) AS n_markers,
       count(*) FILTER (WHERE NOT is_live AND NOT is_delete_marker) AS n_superseded,
       coalesce(sum(size_bytes) FILTER (WHERE NOT is_live), 0)::BIGINT AS excess_bytes
FROM f GROUP BY bucket
