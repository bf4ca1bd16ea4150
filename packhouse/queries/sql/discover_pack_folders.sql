-- uses: jurisdiction_folders
SELECT f.path || '/' || e.name AS pack_path, username, jurisdiction_label, jurisdiction_osmid,
       try_cast(e.name[4:] AS BIGINT) AS pack_id
FROM jurisdiction_folders f
JOIN upload_entries e ON e.isdir AND e.parent = f.path
WHERE regexp_full_match(e.name, '_pk[0-9]+') AND pack_id IS NOT NULL
