-- uses: acceptable_files
SELECT target, hash, octet_length(content) AS size, count(*) AS n_sources
FROM acceptable_files f JOIN donated_packs p ON p.pack_id = f.pack_id AND p.user_resp = f.username
GROUP BY ALL
