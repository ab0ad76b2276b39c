-- Live offsets and commits objects beyond the checkpoint's last committed batch.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key, regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid FROM l GROUP BY 1, 2),
lc AS (SELECT bucket, root, max(TRY_CAST(regexp_extract(file_key, '/commits/([0-9]+)$', 1) AS BIGINT)) AS last_committed FROM f
       WHERE valid AND root <> '' AND regexp_matches(file_key, '^(.*?)/commits/([0-9]+)$')
         AND regexp_extract(file_key, '^(.*?)/commits/([0-9]+)$', 1) = root GROUP BY 1, 2),
v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.bucket, v.object_key FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
k AS (SELECT bucket, object_key, regexp_extract(object_key, '^(.*)/(offsets|commits)/([0-9]+)$', 1) AS root,
             TRY_CAST(regexp_extract(object_key, '^(.*)/(offsets|commits)/([0-9]+)$', 3) AS BIGINT) AS batch_id
      FROM live WHERE regexp_matches(object_key, '^(.*)/(offsets|commits)/([0-9]+)$'))
SELECT k.bucket, k.object_key, k.root, k.batch_id, lc.last_committed FROM k JOIN lc USING (bucket, root)
WHERE k.batch_id > lc.last_committed
