-- The ten most requested objects of each run, ties kept.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL AND object_key IS NOT NULL),
c AS (SELECT run_id, bucket, object_key, count(*) AS n_calls FROM r GROUP BY 1, 2, 3),
k AS (SELECT *, (rank() OVER (PARTITION BY run_id ORDER BY n_calls DESC))::INTEGER AS rank FROM c)
SELECT * FROM k WHERE rank <= 10
