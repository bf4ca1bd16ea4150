SELECT f.parent, f.name, f.owner_name, count(*) FILTER (e.isdir) AS n_folders,
       count(*) FILTER (NOT e.isdir) AS n_files,
       coalesce(sum(e.size) FILTER (NOT e.isdir), 0)::BIGINT AS n_bytes,
       max(e.modification) FILTER (NOT e.isdir) AS last_modified
FROM (FROM upload_entries WHERE isdir) f
LEFT JOIN upload_entries e
    ON e.parent || '/' >= f.parent || '/' || f.name || '/'
   AND e.parent || '/' < f.parent || '/' || f.name || chr(ascii('/') + 1)
GROUP BY ALL
