-- uses: delivered_files
SELECT fpath, fname, username, pack_id, sha256(content) AS hash, octet_length(content) AS n_bytes
FROM delivered_files WHERE NOT isdir
