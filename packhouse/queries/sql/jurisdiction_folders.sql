-- uses: resolve_roots
SELECT r.root || '/' || e.name AS path, r.username,
       e.name AS jurisdiction_label, min(j.osm_id) AS jurisdiction_osmid
FROM resolve_roots r
JOIN upload_entries e ON e.isdir AND e.parent = r.root
JOIN jurisdictions j ON j.isolabel_ext = e.name
GROUP BY ALL
