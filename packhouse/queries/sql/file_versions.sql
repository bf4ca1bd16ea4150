SELECT id, row_number() OVER same_file AS fversion, lag(id) OVER same_file AS previous_id,
       fmeta.size - lag(fmeta.size) OVER same_file AS size_change,
       lead(id) OVER same_file IS NULL AS is_latest
FROM origins
WINDOW same_file AS (PARTITION BY jurisd_osm_id, pack_id, ctype, fname ORDER BY id)
