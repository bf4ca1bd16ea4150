WITH expected AS (
    SELECT fhash || '.' || fmeta.ext AS name, min(id) AS origin_id, arg_min(fhash, id) AS fhash
    FROM origins WHERE name IS NOT NULL GROUP BY 1
)
SELECT name, origin_id, sha256(content) AS actual_hash,
       CASE WHEN s.name IS NULL THEN 'missing'
            WHEN origin_id IS NULL THEN
                if(split_part(name, '.', 1) IN (SELECT fhash FROM origins),
                   'spare_copy', 'unregistered')
            WHEN content IS NULL THEN 'unreadable'
            ELSE if(actual_hash = e.fhash, 'ok', 'corrupt') END AS status
FROM expected e FULL JOIN store_files s USING (name)
