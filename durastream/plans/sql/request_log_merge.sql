-- The merged table: one row per distinct request id.
SELECT DISTINCT ON (request_id) request_id, ts, logged_at, api, bucket, object_key, status FROM api_requests
