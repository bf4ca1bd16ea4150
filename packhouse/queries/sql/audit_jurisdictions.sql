-- uses: jurisdiction_ancestors
WITH checked AS (
    SELECT j.osm_id, j.admin_level IS NULL AS no_level, j.isolabel_ext IS NULL AS no_label,
        j.parent_id IS NULL AND j.admin_level IS DISTINCT FROM 2 AS no_parent,
        j.parent_id IS NOT NULL AND p.osm_id IS NULL AS unknown_parent,
        j.admin_level <= p.admin_level AS level_order,
        j.jurisd_base_id <> p.jurisd_base_id AS country_differs,
        count(j.isolabel_ext) OVER (PARTITION BY j.isolabel_ext) > 1 AS label_repeated,
        count(j.wikidata_id) OVER (PARTITION BY j.wikidata_id) > 1 AS item_repeated,
        j.osm_id IN (SELECT id FROM jurisdiction_ancestors WHERE next = id) AS cycle
    FROM jurisdictions j LEFT JOIN jurisdictions p ON p.osm_id = j.parent_id
)
SELECT osm_id, problem
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (osm_id)) INTO NAME problem VALUE applies)
WHERE applies
