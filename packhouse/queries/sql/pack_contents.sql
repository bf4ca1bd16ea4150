-- uses: hash_uploads
SELECT DISTINCT pack_id, hash FROM hash_uploads WHERE n_bytes > 0
