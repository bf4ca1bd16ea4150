-- uses: delivered_files
SELECT fpath || '/sha256sum.txt' AS path, count(line) AS n_files,
       coalesce(string_agg(line, '' ORDER BY fname), '') AS text
FROM (
    SELECT *, if(is_hashable, sha256(content) || ' *' || fname || chr(10), NULL) AS line
    FROM delivered_files
)
GROUP BY fpath
