-- Per checkpoint: last planned and last committed batch, and whether a restart replays one.
WITH l AS (SELECT DISTINCT ON (bucket, file_key, line_no) * FROM checkpoint_files),
f AS (SELECT bucket, file_key,
             regexp_extract(file_key, '^(.*?)/(?:offsets/|commits/|sources/|metadata)', 1) AS root,
             coalesce(bool_or(line_no = 1 AND line = 'v1'), false) AS valid
      FROM l GROUP BY 1, 2),
b AS (SELECT *, regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 2) AS kind,
             TRY_CAST(regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 3) AS BIGINT) AS n,
             regexp_extract(file_key, '^(.*?)/(offsets|commits)/([0-9]+)$', 1) AS broot
      FROM f WHERE root <> ''),
a AS (SELECT bucket, root, max(n) FILTER (WHERE valid AND kind = 'offsets' AND broot = root) AS last_planned,
             max(n) FILTER (WHERE valid AND kind = 'commits' AND broot = root) AS last_committed
      FROM b GROUP BY 1, 2)
SELECT bucket, root, last_planned, last_committed,
       last_planned IS NOT NULL AND (last_committed IS NULL OR last_planned > last_committed) AS needs_replay
FROM a
