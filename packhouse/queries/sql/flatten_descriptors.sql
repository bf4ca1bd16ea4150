-- uses: listed_descriptor_files
SELECT doc_id, pos, item ->> 'file' AS file, pos = len(files) - 1 AS is_last, layers_keys
FROM readable_descriptors LEFT JOIN listed_descriptor_files USING (doc_id)
