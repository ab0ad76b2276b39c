-- Live objects and bytes under every directory-like prefix.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
p AS (SELECT bucket, size_bytes, '' AS prefix FROM live
      UNION ALL
      SELECT bucket, size_bytes, array_to_string(list_slice(string_split(object_key, '/'), 1, i), '/') || '/' AS prefix
      FROM live, range(1, len(string_split(object_key, '/'))) t(i))
SELECT bucket, prefix, (length(prefix) - length(replace(prefix, '/', '')))::INTEGER AS depth,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
FROM p GROUP BY 1, 2
