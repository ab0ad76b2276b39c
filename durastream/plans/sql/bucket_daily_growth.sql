-- Per bucket and UTC day: versions and markers created, bytes added and the running total.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
d AS (SELECT bucket, CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS new_versions,
             count(*) FILTER (WHERE is_delete_marker) AS new_markers,
             coalesce(sum(size_bytes) FILTER (WHERE NOT is_delete_marker), 0)::BIGINT AS bytes_added
      FROM v GROUP BY 1, 2)
SELECT *, sum(bytes_added) OVER (PARTITION BY bucket ORDER BY day)::BIGINT AS cumulative_bytes FROM d
