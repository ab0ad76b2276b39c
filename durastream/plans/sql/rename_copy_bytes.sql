-- Bytes per run that write-then-rename commits copied, and bytes put directly.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
p AS (SELECT * FROM r WHERE api = 's3.PutObject' AND status = 200),
c AS (SELECT run_id, ts, split_part(copy_source, '/', 1) AS sb, substr(copy_source, strpos(copy_source, '/') + 1) AS sk
      FROM r WHERE api = 's3.CopyObject' AND status = 200 AND strpos(copy_source, '/') > 0),
n AS (SELECT run_id, (SELECT max_by(p.rx_bytes, (p.ts, p.request_id)) FROM p
                      WHERE p.run_id = c.run_id AND p.bucket = c.sb AND p.object_key = c.sk AND p.ts <= c.ts) AS copied
      FROM c WHERE EXISTS (SELECT 1 FROM r d WHERE d.run_id = c.run_id AND d.api = 's3.DeleteObject' AND d.status IN (200, 204)
                           AND d.bucket = c.sb AND d.object_key = c.sk AND d.ts >= c.ts)),
d AS (SELECT run_id, rx_bytes FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.run_id = p.run_id AND c.sb = p.bucket
                                                        AND c.sk = p.object_key AND c.ts >= p.ts))
SELECT run_id, coalesce(n_renames, 0) AS n_renames, coalesce(copied_bytes, 0) AS copied_bytes,
       coalesce(n_direct, 0) AS n_direct, coalesce(direct_bytes, 0) AS direct_bytes
FROM (SELECT DISTINCT run_id FROM r)
LEFT JOIN (SELECT run_id, count(copied) AS n_renames, sum(copied) AS copied_bytes FROM n GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n_direct, sum(rx_bytes) AS direct_bytes FROM d GROUP BY run_id) USING (run_id)
