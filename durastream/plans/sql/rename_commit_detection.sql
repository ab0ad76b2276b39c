-- Write-then-rename commits per run and copies whose source was never deleted.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
c AS (SELECT run_id, request_id, ts, split_part(copy_source, '/', 1) AS sb,
             substr(copy_source, strpos(copy_source, '/') + 1) AS sk
      FROM r WHERE api = 's3.CopyObject' AND status = 200 AND strpos(copy_source, '/') > 0),
f AS (SELECT c.*,
        EXISTS (SELECT 1 FROM r p WHERE p.run_id = c.run_id AND p.api = 's3.PutObject' AND p.status = 200
                AND p.bucket = c.sb AND p.object_key = c.sk AND p.ts <= c.ts) AS has_put,
        EXISTS (SELECT 1 FROM r d WHERE d.run_id = c.run_id AND d.api = 's3.DeleteObject' AND d.status IN (200, 204)
                AND d.bucket = c.sb AND d.object_key = c.sk AND d.ts >= c.ts) AS has_del
      FROM c)
SELECT run_id, count(*) AS n_copies, count(*) FILTER (WHERE has_put AND has_del) AS n_renames,
       count(*) FILTER (WHERE has_put AND NOT has_del) AS n_leftover
FROM f GROUP BY run_id
