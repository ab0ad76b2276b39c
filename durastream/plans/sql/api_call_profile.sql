-- Calls, bytes and server errors per run and API, plus a TOTAL row per run.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests)
SELECT run_id, CASE WHEN grouping(api) = 1 THEN 'TOTAL' ELSE api END AS api, count(*) AS n_calls,
       sum(rx_bytes)::BIGINT AS rx_bytes, sum(tx_bytes)::BIGINT AS tx_bytes,
       count(*) FILTER (WHERE status >= 500) AS n_errors
FROM r GROUP BY GROUPING SETS ((run_id, api), (run_id))
