-- uses: delivered_files
WITH files AS (
    SELECT fpath, fname, lower(ext) AS ext, lower(hex(content)) AS bytes
    FROM delivered_files WHERE is_valid AND NOT isdir
)
SELECT fpath, fname, ext,
       CASE WHEN bytes LIKE '504b0304%' OR bytes LIKE '504b0506%' THEN 'zip'
            WHEN bytes LIKE '1f8b%' THEN 'gz' WHEN bytes LIKE '526172211a07%' THEN 'rar'
            WHEN bytes LIKE '255044462d%' THEN 'pdf' WHEN bytes LIKE '41433130%' THEN 'dwg'
            WHEN bytes[13:30] = lower(hex('OSMHeader')) THEN 'pbf'
            WHEN bytes = '' THEN 'empty' WHEN bytes IS NOT NULL THEN 'other' END AS detected,
       detected = CASE WHEN ext = 'kmz' THEN 'zip'
                       WHEN ext IN ('csv', 'json', 'geojson') THEN 'other' ELSE ext END AS is_match
FROM files
