-- Milliseconds from each batch's start to its commit.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key, regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid, max(modified_at) AS modified_at FROM l GROUP BY 1, 2),
b AS (SELECT f.*, regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 2) AS kind,
             TRY_CAST(regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 3) AS BIGINT) AS n
      FROM f WHERE valid AND root <> '' AND regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 1) = root),
o AS (SELECT b.bucket, b.root, b.n AS batch_id,
             make_timestamp(TRY_CAST((CASE WHEN json_valid(l.line) THEN json_extract_string(l.line, '$.batchTimestampMs') END) AS BIGINT) * 1000) AS batch_ts
      FROM b JOIN l ON l.bucket = b.bucket AND l.file_key = b.file_key AND l.line_no = 2 WHERE b.kind = 'offsets')
SELECT o.bucket, o.root, o.batch_id, o.batch_ts, c.modified_at AS committed_at,
       floor((epoch_us(c.modified_at) - epoch_us(o.batch_ts)) / 1000)::BIGINT AS duration_ms
FROM o JOIN b c ON c.kind = 'commits' AND c.bucket = o.bucket AND c.root = o.root AND c.n = o.batch_id
WHERE o.batch_ts IS NOT NULL
