-- Minutes in which an API's calls exceed its mean by three population standard deviations.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
m AS (SELECT api, date_trunc('minute', ts) AS minute, count(*) AS n_calls FROM r GROUP BY 1, 2),
s AS (SELECT api, avg(n_calls) AS mu, stddev_pop(n_calls) AS sd FROM m GROUP BY api)
SELECT m.api, m.minute, m.n_calls, (m.n_calls - s.mu) / s.sd AS z
FROM m JOIN s USING (api) WHERE s.sd > 0 AND m.n_calls > s.mu + 3 * s.sd
