WITH placed AS (
    SELECT subject, abbrev FROM kb_statements
    JOIN countries ON predicate = 'P17' AND object = 'Q' || wikidata_id
), flagged AS (
    SELECT subject, min(object) AS code, subject IN (SELECT subject FROM placed) AS has_country,
        subject IN (SELECT subject FROM placed JOIN jurisdictions USING (abbrev)
                    WHERE admin_level = 2) AS country_loaded,
        subject IN (SELECT subject FROM kb_statements WHERE predicate = 'label' AND lang = 'en')
            AS has_en,
        subject IN (SELECT subject FROM kb_statements WHERE predicate = 'label' AND lang = 'es')
            AS has_es
    FROM kb_statements WHERE predicate = 'P300' GROUP BY subject
)
SELECT * FROM flagged WHERE NOT (has_country AND country_loaded AND has_en AND has_es)
