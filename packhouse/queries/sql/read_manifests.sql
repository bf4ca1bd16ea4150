WITH manifests AS (
    SELECT parent, string_split(decode(content), chr(10)) AS lines
    FROM upload_entries WHERE NOT isdir AND name = 'sha256sum.txt'
), numbered AS (
    SELECT parent, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM manifests
)
SELECT parent AS refpath, line_no, regexp_extract(line, '^[^[:space:]]+') AS hash,
       if(regexp_matches(line, '[[:space:]]\*'), 'sha256sum-bin', 'sha256sum-text') AS hashtype,
       nullif(regexp_replace(line, '^[^[:space:]]+[[:space:]]*\*?', ''), '') AS file
FROM numbered
WHERE hash <> ''
