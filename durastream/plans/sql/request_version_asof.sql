-- For each read or existence check, the version current at the request's time.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE api IN ('s3.GetObject', 's3.HeadObject') AND object_key IS NOT NULL),
v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
m AS (SELECT r.request_id, max(v.version_seq) AS version_seq FROM r JOIN v
        ON v.bucket = r.bucket AND v.object_key = r.object_key AND v.modified_at <= r.ts GROUP BY 1)
SELECT r.request_id, r.bucket, r.object_key, r.ts, r.status, m.version_seq, v.is_delete_marker
FROM r LEFT JOIN m USING (request_id)
LEFT JOIN v ON v.bucket = r.bucket AND v.object_key = r.object_key AND v.version_seq = m.version_seq
