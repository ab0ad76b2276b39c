-- Live state files per checkpoint root, operator and state partition, with the partition's share of its operator's bytes.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
f AS (SELECT bucket, regexp_extract(object_key, '^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$', 1) AS root,
             CAST(regexp_extract(object_key, '^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$', 2) AS INTEGER) AS operator_id,
             CAST(regexp_extract(object_key, '^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$', 3) AS INTEGER) AS partition,
             regexp_extract(object_key, '^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$', 4) AS name, size_bytes
      FROM live WHERE regexp_matches(object_key, '^(.*?)/state/([0-9]+)/([0-9]+)/([^/]+)$')),
p AS (SELECT bucket, root, operator_id, partition, count(*) AS n_files,
             count(*) FILTER (WHERE name LIKE '%.delta') AS n_delta,
             count(*) FILTER (WHERE name LIKE '%.snapshot') AS n_snapshot, sum(size_bytes)::BIGINT AS total_bytes
      FROM f GROUP BY 1, 2, 3, 4)
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY bucket, root, operator_id), 0) AS share_of_operator FROM p
