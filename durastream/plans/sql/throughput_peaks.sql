-- Peak calls per second of each run.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE run_id IS NOT NULL),
s AS (SELECT run_id, date_trunc('second', ts) AS sec, count(*) AS n FROM r GROUP BY 1, 2)
SELECT run_id, count(*) AS active_seconds, max(n) AS peak_calls,
       min(sec) FILTER (WHERE n = (SELECT max(n) FROM s s2 WHERE s2.run_id = s.run_id)) AS peak_second,
       sum(n)::DOUBLE / count(*) AS mean_calls
FROM s GROUP BY run_id
