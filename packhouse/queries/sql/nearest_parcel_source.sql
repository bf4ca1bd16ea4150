-- uses: jurisdiction_ancestors
SELECT osm_id, above AS source_osm_id, hops, origin_id
FROM jurisdictions LEFT JOIN (
    SELECT a.id AS osm_id, above, hops, o.id AS origin_id
    FROM jurisdiction_ancestors a
    JOIN origins o ON jurisd_osm_id = above AND is_valid AND ctype = 'lotes'
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY hops, o.id DESC) = 1
) USING (osm_id)
WHERE admin_level = 8
