-- uses: delivered_files
SELECT DISTINCT username, fpath FROM delivered_files
