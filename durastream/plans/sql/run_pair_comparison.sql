-- Each paired run against its pair: speed-up and call reduction.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
s AS (SELECT run_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS elapsed_us, count(*) AS n_calls FROM r GROUP BY run_id)
SELECT b.run_id, b.paired_run_id, m.elapsed_us, p.elapsed_us AS pair_elapsed_us, m.n_calls, p.n_calls AS pair_n_calls,
       p.elapsed_us::DOUBLE / nullif(m.elapsed_us, 0) AS speedup, p.n_calls::DOUBLE / nullif(m.n_calls, 0) AS call_reduction
FROM bench_runs b LEFT JOIN s m ON m.run_id = b.run_id LEFT JOIN s p ON p.run_id = b.paired_run_id
WHERE b.paired_run_id IS NOT NULL
