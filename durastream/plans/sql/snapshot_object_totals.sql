-- Per-zip totals of the snapshot result objects' JSON lines.
WITH o AS (SELECT DISTINCT ON (bucket, object_key) * FROM object_blobs
           WHERE bucket = 'landing-zone' AND starts_with(object_key, 'zips/out/')),
l AS (SELECT bucket, object_key, unnest(string_split(decode(content), chr(10))) AS line FROM o),
j AS (SELECT bucket, object_key, line FROM l WHERE json_valid(trim(line)) AND starts_with(ltrim(line, ' '), '{')),
p AS (SELECT bucket, object_key,
             CASE WHEN json_type(line, '$.Zipcode') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  THEN json_extract(line, '$.Zipcode')::VARCHAR ELSE json_extract_string(line, '$.Zipcode') END AS zipcode,
             CASE WHEN json_type(line, '$.count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(line, '$.count') AS BIGINT) END AS cnt
      FROM j)
SELECT zipcode AS Zipcode, sum(cnt)::BIGINT AS total, count(DISTINCT (bucket, object_key)) AS n_objects, count(*) AS n_lines
FROM p WHERE zipcode IS NOT NULL AND cnt IS NOT NULL GROUP BY 1
