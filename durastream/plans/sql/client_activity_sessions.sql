-- Each client's requests split into sessions by more than 30 seconds of silence.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS new_s
      FROM r WINDOW w AS (PARTITION BY client_host ORDER BY ts)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY client_host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_calls,
       count(*) FILTER (WHERE status >= 500) AS n_errors
FROM s GROUP BY client_host, sid
