-- uses: delivered_files
SELECT *, sha256(content) AS hash, hash || '.' || ext AS target
FROM delivered_files
WHERE is_valid AND is_hashable AND content IS NOT NULL
  AND username IN (SELECT username FROM auth_users)
  AND NOT EXISTS (FROM origins WHERE fhash = sha256(content))
