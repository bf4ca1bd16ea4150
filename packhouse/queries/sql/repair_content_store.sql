-- uses: audit_content_store
WITH intact AS (
    SELECT *, sha256(content) AS fhash FROM (
        SELECT 'store' AS kind, name AS source, content FROM store_files
        UNION ALL
        SELECT 'upload', parent || '/' || name, content FROM upload_entries WHERE NOT isdir
    )
    QUALIFY row_number() OVER (PARTITION BY fhash ORDER BY kind = 'upload', source) = 1
)
SELECT name, origin_id, status AS problem, coalesce(kind, 'lost') AS source_kind, source,
       octet_length(content) AS size
FROM audit_content_store JOIN origins ON id = origin_id LEFT JOIN intact USING (fhash)
WHERE status IN ('missing', 'unreadable', 'corrupt')
