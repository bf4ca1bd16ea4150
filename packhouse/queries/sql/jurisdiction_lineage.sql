-- uses: jurisdiction_ancestors
SELECT id AS osm_id,
       CASE WHEN bool_or(level = 2) THEN 'rooted'
            WHEN bool_or(list_contains(trail, next)) THEN 'cycle' ELSE 'orphan' END AS status,
       arg_min(above, hops) FILTER (level = 2) AS country_osm_id,
       min(hops) FILTER (level = 2) AS depth, arg_min(trail, hops) FILTER (level = 2) AS lineage
FROM jurisdiction_ancestors GROUP BY id
