-- One line per run: settings and the writes, copies, lists and errors it caused.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
a AS (SELECT run_id, count(*) AS n_calls, count(*) FILTER (WHERE api = 's3.PutObject') AS n_puts,
             count(*) FILTER (WHERE api = 's3.CopyObject') AS n_copies,
             count(*) FILTER (WHERE api IN ('s3.ListObjectsV2', 's3.ListObjectVersions')) AS n_lists,
             count(*) FILTER (WHERE status >= 500) AS n_errors FROM r GROUP BY run_id)
SELECT b.run_id, b.manager, b.shuffle_partitions, b.ended_at IS NULL AS aborted,
       coalesce(n_calls, 0) AS n_calls, coalesce(n_puts, 0) AS n_puts, coalesce(n_copies, 0) AS n_copies,
       coalesce(n_lists, 0) AS n_lists, coalesce(n_errors, 0) AS n_errors
FROM bench_runs b LEFT JOIN a USING (run_id)
