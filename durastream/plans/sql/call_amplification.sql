-- Per run: elapsed time, calls, calls per object and calls relative to the first rename run.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
s AS (SELECT run_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS elapsed_us, count(*) AS n_calls,
             count(DISTINCT (bucket, object_key)) FILTER (WHERE object_key IS NOT NULL) AS n_objects
      FROM r WHERE run_id IN (SELECT run_id FROM bench_runs) GROUP BY run_id),
b AS (SELECT min(run_id) AS run_id FROM bench_runs WHERE manager = 'rename')
SELECT run_id, elapsed_us, n_calls, n_objects,
       n_calls::DOUBLE / nullif(n_objects, 0) AS calls_per_object,
       n_calls::DOUBLE / nullif((SELECT s2.n_calls FROM s s2 JOIN b USING (run_id)), 0) AS calls_vs_baseline
FROM s
