-- Live objects and bytes per checkpoint root and kind of checkpoint file.
WITH v AS (SELECT DISTINCT ON (bucket, object_key, version_seq) * FROM object_versions),
top AS (SELECT bucket, object_key, max(version_seq) AS version_seq FROM v GROUP BY 1, 2),
live AS (SELECT v.* FROM v JOIN top USING (bucket, object_key, version_seq) WHERE NOT v.is_delete_marker),
k AS (SELECT bucket, object_key, size_bytes,
             regexp_extract(object_key, '^(.*?)/(offsets|commits|sources|state|metadata)(/|$)', 1) AS root,
             regexp_matches(object_key, '^(.*?)/(offsets|commits|sources|state|metadata)(/|$)') AS has_root,
             regexp_extract(object_key, '([^/]*)$', 1) AS last
      FROM live)
SELECT bucket, root,
       CASE WHEN object_key LIKE '%.crc' THEN 'checksum'
            WHEN regexp_matches(object_key, '(^|/)offsets(/|$)') THEN 'offsets'
            WHEN regexp_matches(object_key, '(^|/)commits(/|$)') THEN 'commits'
            WHEN regexp_matches(object_key, '(^|/)sources(/|$)') THEN 'sources'
            WHEN regexp_matches(object_key, '(^|/)state(/|$)') AND last LIKE '%.delta' THEN 'state_delta'
            WHEN regexp_matches(object_key, '(^|/)state(/|$)') AND last LIKE '%.snapshot' THEN 'state_snapshot'
            WHEN regexp_matches(object_key, '(^|/)state(/|$)') AND regexp_matches(object_key, '(^|/)_metadata(/|$)') THEN 'state_metadata'
            WHEN last = 'metadata' THEN 'metadata'
            ELSE 'other' END AS kind,
       count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
FROM k WHERE has_root GROUP BY 1, 2, 3
