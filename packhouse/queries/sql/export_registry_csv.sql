SELECT id, jurisd_osm_id, pack_id, fhash, fname, ctype, is_valid, is_open,
       fmeta.fpath, fmeta.size, fmeta.modification, config.staging_db, kx_cmds
FROM origins
