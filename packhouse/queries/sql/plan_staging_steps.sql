WITH accepted AS (SELECT * FROM origins WHERE is_open AND is_valid)
SELECT id AS origin_id, 1 AS step_no, 'prepare' AS action, NULL::VARCHAR AS source,
       '/srv/staging/orig' || id AS target, NULL::INT AS srid
FROM accepted WHERE kx_cmds IS NULL
UNION ALL
SELECT id, 2, 'unzip', concat(fmeta.fpath, '/', fname), '/srv/staging/orig' || id, NULL
FROM accepted WHERE kx_cmds IS NULL AND lower(fmeta.ext) = 'zip'
UNION ALL
SELECT id, 3, 'load', regexp_replace(fname, '\.[^.]+$', '') || '.shp', 't' || id || '_01', 31983
FROM accepted WHERE ctype = 'lotes' AND coalesce(len(kx_cmds), 3) = 3
