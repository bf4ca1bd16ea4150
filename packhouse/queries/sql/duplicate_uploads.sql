-- uses: hash_uploads
SELECT hash, count(*) AS n_files, count(DISTINCT pack_id) AS n_packs,
       count(DISTINCT username) AS n_users, (sum(n_bytes) - max(n_bytes))::BIGINT AS spare_bytes,
       first(fpath || '/' || fname ORDER BY pack_id, fname, fpath) AS first_path,
       EXISTS (FROM origins WHERE fhash = hash) AS is_registered
FROM hash_uploads WHERE hash IS NOT NULL
GROUP BY hash HAVING count(*) > 1
