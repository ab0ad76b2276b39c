-- Whether each checkpoint kept one state-partition setting across its batches.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key, regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid FROM l GROUP BY 1, 2),
o AS (SELECT f.bucket, f.root, TRY_CAST(regexp_extract(f.file_key, '/offsets/([0-9]+)$', 1) AS BIGINT) AS n,
             (CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, '$.conf."spark.sql.shuffle.partitions"') END) AS p
      FROM f LEFT JOIN l ON l.bucket = f.bucket AND l.file_key = f.file_key AND l.line_no = 2
      WHERE f.valid AND f.root <> '' AND regexp_matches(f.file_key, '^(.*?)/offsets/([0-9]+)$')
        AND regexp_extract(f.file_key, '^(.*?)/offsets/([0-9]+)$', 1) = f.root)
SELECT bucket, root, count(*) AS n_batches, arg_min(p, n) AS first_partitions, count(DISTINCT p) AS n_values,
       count(DISTINCT p) > 1 AS changed
FROM o GROUP BY 1, 2
