-- uses: acceptable_files, refresh_donated_packs
SELECT f.* FROM acceptable_files f
JOIN refresh_donated_packs p ON p.pack_id = f.pack_id AND p.user_resp = f.username
