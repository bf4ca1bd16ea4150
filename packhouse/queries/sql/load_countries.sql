SELECT osm_id, jurisd_base_id, abbrev, abbrev AS isolabel_ext, name, name_en, wikidata_id,
       2 AS admin_level, NULL::BIGINT AS parent_id,
       osm_id NOT IN (SELECT osm_id FROM jurisdictions) AS is_new
FROM countries
