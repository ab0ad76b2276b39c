-- Each landed file with the checkpoints and batches that consumed it.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key, regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid FROM l GROUP BY 1, 2),
c AS (SELECT bucket, root, TRY_CAST(regexp_extract(file_key, '/commits/([0-9]+)$', 1) AS BIGINT) AS n FROM f
      WHERE valid AND root <> '' AND regexp_matches(file_key, '^(.*?)/commits/([0-9]+)$')
        AND regexp_extract(file_key, '^(.*?)/commits/([0-9]+)$', 1) = root),
s AS (SELECT f.bucket, f.root, TRY_CAST((CASE WHEN json_valid(l.line) THEN json_extract(l.line, '$.batchId') END) AS BIGINT) AS batch_id,
             regexp_replace(regexp_replace((CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, '$.path') END), '^(file://|file:|s3a://)', ''), '^/+', '') AS file_path
      FROM f JOIN l USING (bucket, file_key)
      WHERE f.valid AND f.root <> '' AND strpos(f.file_key, '/sources/') > 0 AND l.line_no > 1 AND json_valid(l.line))
SELECT DISTINCT s.file_path, s.bucket, s.root, s.batch_id,
       EXISTS (SELECT 1 FROM c WHERE c.bucket = s.bucket AND c.root = s.root AND c.n = s.batch_id) AS is_committed
FROM s WHERE s.batch_id IS NOT NULL AND s.file_path IN (SELECT file_path FROM landed_lines)
