-- uses: listed_descriptor_files
WITH layers AS (
    SELECT doc_id, pack_id, unnest(layers_keys) AS layer,
           unnest(json_extract(note, '$.layers.*')) -> 'file' AS number
    FROM readable_descriptors WHERE layers_keys IS NOT NULL
), resolved AS (
    SELECT l.doc_id, pack_id, layer, first(item ->> 'file' ORDER BY pos) AS file
    FROM layers l
    LEFT JOIN listed_descriptor_files f ON f.doc_id = l.doc_id AND (item -> 'p') = number
    GROUP BY ALL
)
SELECT doc_id, layer, file, id AS origin_id,
       CASE WHEN file IS NULL THEN 'no_file' WHEN id IS NULL THEN 'unregistered'
            WHEN coalesce(r.pack_id <> o.pack_id, true) THEN 'other_pack'
            ELSE if(is_valid, 'ok', 'invalid') END AS status
FROM resolved r LEFT JOIN origins o ON file IS NOT NULL AND fhash = split_part(file, '.', 1)
QUALIFY row_number() OVER (PARTITION BY doc_id, layer ORDER BY id) = 1
