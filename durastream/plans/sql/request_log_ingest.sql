-- The clean request table: one row per request with its UTC day and split target.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
t AS (SELECT *, regexp_replace(uri, '^\s+|\s+$', '', 'g') AS u FROM r),
m AS (SELECT *, coalesce(regexp_matches(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$'), false) AS ok FROM t)
SELECT request_id, CAST(timezone('UTC', ts) AS DATE) AS day, run_id, ts, api, bucket, object_key, status, rx_bytes,
       tx_bytes, duration_us,
       CASE WHEN ok THEN regexp_extract(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$', 1) END AS uri_bucket,
       CASE WHEN ok THEN regexp_extract(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$', 2) END AS uri_key,
       ok AS uri_valid
FROM m
