-- uses: delivered_files, read_manifests
SELECT fpath, username, count(*) FILTER (is_hashable) AS n_files,
       count(*) FILTER (is_hashable AND f.modification > m.modification) AS n_newer,
       count(*) FILTER (is_hashable AND l.file IS NULL) AS n_unlisted,
       CASE WHEN count(m.name) = 0 THEN 'no_manifest' WHEN n_newer > 0 THEN 'newer_files'
            WHEN n_unlisted > 0 THEN 'unlisted_files' ELSE 'fresh' END AS status
FROM delivered_files f
LEFT JOIN upload_entries m ON m.parent = fpath AND m.name = 'sha256sum.txt' AND NOT m.isdir
LEFT JOIN (SELECT DISTINCT refpath, file FROM read_manifests) l ON refpath = fpath AND file = fname
GROUP BY fpath, username
