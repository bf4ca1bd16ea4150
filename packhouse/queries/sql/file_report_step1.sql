-- uses: delivered_files
SELECT * EXCLUDE (modification, content, is_hashable) FROM delivered_files
