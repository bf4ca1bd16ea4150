-- uses: unregistered_files
SELECT fpath || '/' || fname AS source, '/store/' || hash || '.' || ext AS target, hash
FROM unregistered_files
