-- uses: hash_uploads, read_manifests
WITH declared AS (
    SELECT refpath AS fpath, file AS fname, min(lower(hash)) AS hash,
           count(DISTINCT lower(hash)) AS n
    FROM read_manifests
    WHERE file IS NOT NULL AND refpath IN (SELECT fpath FROM delivered_files)
    GROUP BY ALL
)
SELECT fpath, fname,
       CASE WHEN f.username IS NULL THEN 'no_file' WHEN d.n IS NULL THEN 'undeclared'
            WHEN f.hash IS NULL THEN 'unreadable' WHEN d.n > 1 THEN 'conflict'
            WHEN f.hash = d.hash THEN 'match' ELSE 'mismatch' END AS status,
       f.hash AS actual_hash, d.hash AS declared_hash, coalesce(d.n, 0) AS n_declared
FROM hash_uploads f FULL JOIN declared d USING (fpath, fname)
