-- Versions, live objects, markers and excess bytes per checkpoint root.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS top_seq FROM v GROUP BY 1, 2),
f AS (SELECT v.*, (v.version_seq = top.top_seq AND NOT v.is_delete_marker) AS is_live,
             regexp_extract(v.object_key, '^(.*?)/(offsets|commits|sources|state|metadata)(/|$)', 1) AS root,
             regexp_matches(v.object_key, '^(.*?)/(offsets|commits|sources|state|metadata)(/|$)') AS has_root
      FROM v JOIN top USING (bucket, object_key))
SELECT bucket, root, count(*) AS n_versions, count(*) FILTER (WHERE is_live) AS n_live,
       count(*) FILTER (WHERE is_delete_marker) AS n_markers,
       count(*) - count(*) FILTER (WHERE is_live) AS n_excess,
       coalesce(sum(size_bytes) FILTER (WHERE NOT is_live), 0)::BIGINT AS excess_bytes
FROM f WHERE has_root GROUP BY bucket, root
