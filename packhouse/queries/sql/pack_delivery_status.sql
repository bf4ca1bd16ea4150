-- uses: unregistered_files
WITH counted AS (
    SELECT pack_id,
        (SELECT count(*) FROM discover_pack_folders WHERE pack_id = p.pack_id) AS n_folders,
        (SELECT count(*) FROM file_report_step2 WHERE pack_id = p.pack_id) AS n_files,
        (SELECT count(*) FROM file_report_step2 WHERE pack_id = p.pack_id AND is_valid) AS n_valid,
        (SELECT count(DISTINCT hash) FROM unregistered_files WHERE pack_id = p.pack_id)
            AS n_waiting,
        (SELECT count(*) FROM origins WHERE pack_id = p.pack_id) AS n_origins
    FROM (
        SELECT pack_id FROM donated_packs
        UNION SELECT pack_id FROM discover_pack_folders
        UNION SELECT pack_id FROM origins WHERE pack_id IS NOT NULL
    ) p
)
SELECT *, CASE WHEN pack_id NOT IN (SELECT pack_id FROM donated_packs) THEN 'unknown_pack'
               WHEN n_waiting > 0 THEN 'waiting' WHEN n_origins + n_valid > 0 THEN 'archived'
               WHEN n_files > 0 THEN 'refused' WHEN n_folders > 0 THEN 'empty'
               ELSE 'not_delivered' END AS status
FROM counted
