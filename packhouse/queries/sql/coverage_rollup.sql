-- uses: jurisdiction_ancestors
SELECT above AS osm_id, count(o.id) FILTER (hops = 0) AS n_own, count(o.id) AS n_origins,
       coalesce(sum(fmeta.size), 0)::BIGINT AS n_bytes, count(DISTINCT pack_id) AS n_packs,
       count(DISTINCT a.id) FILTER (admin_level = 8) AS n_towns,
       count(DISTINCT jurisd_osm_id) FILTER (admin_level = 8) AS n_towns_covered
FROM jurisdiction_ancestors a
JOIN jurisdictions j ON j.osm_id = a.id
LEFT JOIN origins o ON o.is_valid AND jurisd_osm_id = a.id
GROUP BY above
