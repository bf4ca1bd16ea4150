SELECT id AS origin_id, pack_id, count(*) OVER (PARTITION BY pack_id) AS group_size,
       CASE WHEN name IS NULL THEN 'missing' WHEN sha256(content) = fhash THEN 'ok'
            ELSE 'damaged' END AS status
FROM origins LEFT JOIN store_files ON name = fhash || '.' || fmeta.ext
WHERE fhash IS NOT NULL AND fmeta.ext IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pack_id ORDER BY sha256('round1:' || id))
    <= ceil(group_size / 20)
