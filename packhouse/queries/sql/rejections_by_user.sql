-- uses: file_report_step2
SELECT r.username, count(DISTINCT r.pack_id) AS n_packs, count(*) AS n_files,
       count(*) FILTER (r.is_valid) AS n_valid,
       count(*) FILTER (r.is_valid_err LIKE '%ER01%') AS n_extension,
       count(*) FILTER (r.is_valid_err LIKE '%ER03%') AS n_unauthorized,
       count(*) FILTER (r.is_valid_err LIKE '%ER04%') AS n_no_hash,
       coalesce(sum(size) FILTER (NOT r.is_valid AND NOT isdir), 0)::BIGINT AS refused_bytes,
       n_valid / n_files AS valid_share
FROM file_report_step2 r JOIN delivered_files USING (fpath, fname)
GROUP BY r.username
