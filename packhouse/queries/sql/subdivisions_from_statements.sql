SELECT c.abbrev AS country, code.object AS code,
       'http://kb.example/entity/' || code.subject AS item,
       en.object AS label_en, es.object AS label_es,
       min(more.object) FILTER (more.predicate = c.local_prop) AS local_id,
       try_cast(regexp_extract(min(more.object) FILTER (more.predicate = 'P402'), '^[0-9]+$')
                AS BIGINT) AS osmid_min,
       min(more.object) FILTER (more.predicate = 'P473') AS ldc
FROM kb_statements code
JOIN kb_statements land ON land.subject = code.subject AND land.predicate = 'P17'
JOIN countries c ON land.object = 'Q' || c.wikidata_id
JOIN kb_statements en ON en.subject = code.subject AND en.predicate = 'label' AND en.lang = 'en'
JOIN kb_statements es ON es.subject = code.subject AND es.predicate = 'label' AND es.lang = 'es'
JOIN kb_statements more ON more.subject = code.subject
WHERE code.predicate = 'P300'
GROUP BY 1, 2, 3, 4, 5
