-- uses: discover_pack_folders
WITH files AS (
    SELECT parent, size, coalesce(sha256(content) IN (
        SELECT sha256(content) FROM store_files INTERSECT SELECT fhash FROM origins
    ), false) AS is_safe
    FROM upload_entries WHERE NOT isdir AND name NOT IN ('sha256sum.txt', 'README.md', 'README.txt')
)
SELECT pack_path, username, pack_id, count(parent) AS n_files,
       count(*) FILTER (NOT is_safe) AS n_at_risk, coalesce(sum(size), 0)::BIGINT AS n_bytes,
       n_at_risk = 0 AS is_clearable
FROM discover_pack_folders LEFT JOIN files ON starts_with(parent || '/', pack_path || '/')
GROUP BY pack_path, username, pack_id
