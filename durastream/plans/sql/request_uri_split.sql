-- Bucket and key of every request target.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, uri FROM api_requests),
t AS (SELECT request_id, regexp_replace(uri, '^\s+|\s+$', '', 'g') AS u FROM r),
m AS (SELECT request_id, regexp_extract(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$', 1) AS b,
             regexp_extract(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$', 2) AS k,
             coalesce(regexp_matches(u, '^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$'), false) AS ok FROM t)
SELECT request_id, CASE WHEN ok THEN b END AS bucket, CASE WHEN ok THEN k END AS key, ok AS is_valid FROM m
