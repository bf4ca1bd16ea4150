-- uses: delivered_files
SELECT parent, name, size, CASE
    WHEN NOT EXISTS (FROM resolve_roots WHERE starts_with(e.parent || '/', home || '/'))
        THEN 'no_home'
    WHEN NOT EXISTS (FROM resolve_roots WHERE starts_with(e.parent || '/', root || '/'))
        THEN 'outside_inbox'
    WHEN NOT EXISTS (FROM jurisdiction_folders WHERE starts_with(e.parent || '/', path || '/'))
        THEN 'no_jurisdiction'
    WHEN NOT EXISTS (FROM discover_pack_folders
                     WHERE starts_with(e.parent || '/', pack_path || '/'))
        THEN 'no_pack'
    ELSE 'too_deep' END AS reason
FROM upload_entries e
ANTI JOIN delivered_files ON fpath = parent AND fname = name
WHERE NOT isdir AND starts_with(parent, '/home/')
  AND name NOT IN ('sha256sum.txt', 'README.md', 'README.txt')
