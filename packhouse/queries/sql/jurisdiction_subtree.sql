WITH RECURSIVE reached(id) AS (
    SELECT osm_id FROM jurisdictions SEMI JOIN (
        FROM countries WHERE status_dataset IN ('ACTIVE', 'PREPARING')
    ) USING (abbrev) WHERE admin_level = 2
    UNION
    SELECT osm_id FROM reached JOIN jurisdictions ON parent_id = id
)
SELECT isolabel_ext, osm_id, abbrev, name, name_en, parent_id, lexlabel, wikidata_id,
       jurisd_base_id, jurisd_local_id, admin_level
FROM jurisdictions JOIN reached ON id = osm_id
