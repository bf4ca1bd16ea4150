-- uses: new_intake_files
SELECT hash AS fhash, jurisdiction_osmid AS jurisd_osm_id, pack_id, ctype, fpath, fname, username,
       ext, size, 'sha256sum-bin' AS hashtype, is_valid, true AS is_open
FROM new_intake_files
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY pack_id, fname, fpath) = 1
