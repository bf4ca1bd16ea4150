SELECT DISTINCT origin_id AS gid_prefix, gid, lower(hex(geom)) AS geom_hex, srid,
       ref, street, num, area
FROM staged_features JOIN origins ON id = origin_id
WHERE is_open AND is_valid AND ctype = 'lotes' AND len(kx_cmds) = 4
