-- How late log rows arrive per hour of request time.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests)
SELECT date_trunc('hour', ts) AS hour, count(*) AS n_calls,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 600000000) AS n_late,
       max(epoch_us(logged_at) - epoch_us(ts)) AS max_delay_us
FROM r GROUP BY 1
