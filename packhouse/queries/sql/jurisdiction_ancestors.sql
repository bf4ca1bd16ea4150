WITH RECURSIVE walk(id, above, next, level, trail) AS (
    SELECT osm_id, osm_id, parent_id, admin_level, [osm_id] FROM jurisdictions
    UNION ALL
    SELECT id, osm_id, parent_id, admin_level, list_prepend(osm_id, trail)
    FROM walk JOIN jurisdictions ON osm_id = next
    WHERE NOT list_contains(trail, osm_id)
)
SELECT *, len(trail)::INT - 1 AS hops FROM walk
