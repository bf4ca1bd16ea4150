-- uses: readable_descriptors
SELECT doc_id, generate_subscripts(files, 1)::INT - 1 AS pos, unnest(files) AS item
FROM readable_descriptors
