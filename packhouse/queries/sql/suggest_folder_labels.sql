-- uses: resolve_roots
WITH misspelt AS (
    SELECT parent, name, replace(lower(trim(name, ' ')), '_', '-') AS a
    FROM upload_entries
    WHERE isdir AND parent IN (SELECT root FROM resolve_roots)
      AND NOT EXISTS (FROM jurisdictions j WHERE j.isolabel_ext = upload_entries.name)
), labels AS (
    SELECT osm_id, isolabel_ext, replace(lower(trim(isolabel_ext, ' ')), '_', '-') AS b
    FROM jurisdictions
), near AS (
    SELECT parent, name, osm_id, isolabel_ext, (a <> b)::INT AS distance
    FROM misspelt JOIN labels ON abs(length(a) - length(b)) <= 1
    WHERE (a[1] = b[1] OR a[-1] = b[-1] OR length(a) <= 1) AND list_bool_or([
        left(a, i) = left(b, i) AND (
            a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:]
        ) FOR i IN range(length(a) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY parent, name)
)
SELECT parent, name, arg_min(isolabel_ext, osm_id) AS suggested_label, min(osm_id) AS osm_id,
       min(distance) AS distance, count(osm_id) AS n_candidates
FROM misspelt LEFT JOIN near USING (parent, name)
GROUP BY parent, name
