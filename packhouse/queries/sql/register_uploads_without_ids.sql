-- uses: unregistered_files
SELECT hash AS fhash, jurisdiction_osmid AS jurisd_osm_id, pack_id, ctype, fpath, fname, hashtype,
       true AS is_open, 'ingest1' AS staging_db,
       'prepare' || if(lower(ext) = 'zip', ',unzip', '') || if(ctype = 'lotes', ',load', '')
           AS actions
FROM unregistered_files
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY pack_id, fname, fpath) = 1
