-- Live objects and bytes per bucket and storage class, with the class's share of the bucket's live bytes.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
c AS (SELECT bucket, storage_class, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes FROM live GROUP BY 1, 2)
SELECT bucket, storage_class, n_objects, total_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY bucket), 0) AS share
FROM c
