-- uses: discover_pack_folders
WITH listed AS (
    SELECT p.*, 'std' AS ctype, e.*
    FROM discover_pack_folders p
    JOIN upload_entries e ON e.parent = p.pack_path AND NOT e.isdir
    UNION ALL
    SELECT p.*, sub.name, e.*
    FROM discover_pack_folders p
    JOIN upload_entries sub ON sub.parent = p.pack_path AND sub.isdir
    JOIN upload_entries e ON e.parent = sub.parent || '/' || sub.name
)
SELECT parent AS fpath, name AS fname, username, jurisdiction_osmid, pack_id, ctype,
       row_number() OVER (PARTITION BY username ORDER BY pack_id, ctype, name, parent) AS fid,
       isdir, size, modification, content,
       nullif(regexp_extract(name, '\.([^.]*)$', 1), '') AS ext,
       coalesce(strlen(ext) = length(ext) AND lower(ext) IN (
           'zip', 'gz', 'rar', 'geojson', 'json', 'csv', 'dwg', 'pdf', 'pbf', 'kmz'
       ), false) AS is_valid,
       CASE WHEN NOT is_valid THEN '#ER01: file extension unknown; ' END AS is_valid_err,
       NOT isdir AND name LIKE '%.%' AND name NOT LIKE '.%' AS is_hashable
FROM listed
WHERE name NOT IN ('sha256sum.txt', 'README.md', 'README.txt')
