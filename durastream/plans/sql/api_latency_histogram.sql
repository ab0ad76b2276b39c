-- Durations per API in powers-of-two buckets with cumulative shares.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE duration_us IS NOT NULL),
b AS (SELECT api, (CASE WHEN duration_us < 1 THEN -1 ELSE bit_length(bin(duration_us)) / 8 - 1 END)::INTEGER AS bucket
      FROM r),
c AS (SELECT api, bucket, count(*) AS n_calls FROM b GROUP BY 1, 2)
SELECT api, bucket, n_calls,
       sum(n_calls) OVER (PARTITION BY api ORDER BY bucket) / sum(n_calls) OVER (PARTITION BY api) AS cum_share
FROM c
