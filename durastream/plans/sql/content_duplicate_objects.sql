-- Objects whose bytes equal another object's.
WITH o AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, content FROM object_blobs),
g AS (SELECT *, count(*) OVER (PARTITION BY content) AS group_size,
             min(bucket || '/' || object_key) OVER (PARTITION BY content) AS group_first FROM o)
SELECT bucket, object_key, octet_length(content)::BIGINT AS size_bytes, group_size, group_first FROM g WHERE group_size >= 2
