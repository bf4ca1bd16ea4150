SELECT level, if(level LIKE 'country%', jurisd_base_id, NULL) AS jurisd_base_id,
       if(level LIKE '%ctype', ctype, NULL) AS ctype, count(*) AS n_origins,
       count(*) FILTER (is_open AND is_valid) AS n_open_valid,
       count(*) FILTER (is_open AND NOT is_valid) AS n_open_invalid,
       coalesce(sum(fmeta.size), 0)::BIGINT AS n_bytes
FROM (SELECT *, unnest(['country_ctype', 'country', 'ctype', 'all']) AS level FROM origins)
LEFT JOIN jurisdictions ON osm_id = jurisd_osm_id
GROUP BY 1, 2, 3
