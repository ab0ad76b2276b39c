-- Objects receiving at least one percent of all requests with an object key (exact counts).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE object_key IS NOT NULL),
c AS (SELECT bucket, object_key, count(*) AS est_calls FROM r GROUP BY 1, 2)
SELECT * FROM c WHERE est_calls >= 0.01 * (SELECT count(*) FROM r)
