-- Each planned batch of every checkpoint with start time, commit flag and input files.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key, regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid FROM l GROUP BY 1, 2),
b AS (SELECT f.*, regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 2) AS kind,
             TRY_CAST(regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 3) AS BIGINT) AS n
      FROM f WHERE valid AND root <> '' AND regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 1) = root),
o AS (SELECT b.bucket, b.root, b.n AS batch_id,
             make_timestamp(TRY_CAST((CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, '$.batchTimestampMs') END) AS BIGINT) * 1000) AS batch_ts
      FROM b LEFT JOIN l ON l.bucket = b.bucket AND l.file_key = b.file_key AND l.line_no = 2 WHERE b.kind = 'offsets'),
s AS (SELECT f.bucket, f.root, TRY_CAST((CASE WHEN json_valid(l.line) THEN json_extract(l.line, '$.batchId') END) AS BIGINT) AS batch_id,
             regexp_replace(regexp_replace((CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, '$.path') END), '^(file://|file:|s3a://)', ''), '^/+', '') AS path
      FROM f JOIN l USING (bucket, file_key)
      WHERE f.valid AND f.root <> '' AND strpos(f.file_key, '/sources/') > 0 AND l.line_no > 1 AND json_valid(l.line)),
n AS (SELECT bucket, root, batch_id, count(DISTINCT path) AS n_files FROM s WHERE batch_id IS NOT NULL AND path IS NOT NULL GROUP BY 1, 2, 3)
SELECT o.bucket, o.root, o.batch_id, o.batch_ts,
       EXISTS (SELECT 1 FROM b c WHERE c.kind = 'commits' AND c.bucket = o.bucket AND c.root = o.root AND c.n = o.batch_id) AS is_committed,
       coalesce(n.n_files, 0) AS n_files
FROM o LEFT JOIN n USING (bucket, root, batch_id)
