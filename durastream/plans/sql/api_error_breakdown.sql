-- Hourly calls and client and server errors per API.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests)
SELECT api, date_trunc('hour', ts) AS hour, count(*) AS n_calls,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_share
FROM r GROUP BY 1, 2
