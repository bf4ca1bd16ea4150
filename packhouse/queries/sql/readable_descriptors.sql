SELECT doc_id, pack_id, if(json_valid(body), body, NULL)::JSON AS note,
       if(json_type(note, '$.files') = 'ARRAY', json_extract(note, '$.files[*]'), []) AS files,
       if(json_type(note, '$.layers') = 'OBJECT', json_keys(note, '$.layers'), NULL) AS layers_keys
FROM pack_descriptors
