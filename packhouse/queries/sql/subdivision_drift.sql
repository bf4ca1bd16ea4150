-- uses: subdivisions_from_statements
SELECT osm_id, field, stored_value, min(offered) AS source_value
FROM (
    SELECT osm_id, unnest(['isolabel_ext', 'name', 'name_en', 'osm_id']) AS field,
           unnest([isolabel_ext, name, name_en, osm_id::VARCHAR]) AS stored_value,
           unnest([code, label_es, label_en, coalesce(osmid_min, -wikidata_id)::VARCHAR]) AS offered
    FROM jurisdictions
    JOIN subdivisions_from_statements ON item = 'http://kb.example/entity/Q' || wikidata_id
    WHERE admin_level = 4
)
GROUP BY ALL HAVING count(*) FILTER (offered = stored_value) = 0
