-- uses: intake_run_without_ids
SELECT id AS old_id, fhash, jurisd_osm_id, pack_id, ctype, fmeta.fpath, fname, fmeta.size,
       is_valid, is_open
FROM origins
UNION ALL
SELECT NULL, fhash, jurisd_osm_id, pack_id, ctype, fpath, fname, size, is_valid, is_open
FROM intake_run_without_ids
