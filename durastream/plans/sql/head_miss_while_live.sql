-- Existence checks answered 404 while a live data version was current.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE api = 's3.HeadObject' AND status = 404 AND object_key IS NOT NULL),
v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
m AS (SELECT r.request_id, max(v.version_seq) AS version_seq FROM r JOIN v
        ON v.bucket = r.bucket AND v.object_key = r.object_key AND v.modified_at <= r.ts GROUP BY 1)
SELECT r.request_id, r.bucket, r.object_key, r.ts, m.version_seq
FROM r JOIN m USING (request_id)
JOIN v ON v.bucket = r.bucket AND v.object_key = r.object_key AND v.version_seq = m.version_seq
WHERE NOT v.is_delete_marker
