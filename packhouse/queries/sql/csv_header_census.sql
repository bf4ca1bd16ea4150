-- uses: delivered_files
WITH first_lines AS (
    SELECT ctype, pack_id, regexp_extract(hex(content), '^([^0].|0[^A])*') AS bytes
    FROM delivered_files WHERE NOT isdir AND lower(ext) = 'csv'
), decoded AS (
    SELECT ctype, pack_id, regexp_replace(array_to_string([
        coalesce(try(decode(unhex(letter))), chr(65533)) FOR letter IN regexp_extract_all(
            bytes, '(C[2-9A-F]|D.)[89AB].|(E0[AB]|ED[89]|E[^0D][89AB]).([89AB].)?'
                || '|(F0[9AB]|F48|F[123][89AB]).([89AB].){0,2}|..')
    ], ''), '^\x{FEFF}|\r$', '', 'g') AS line,
    if(len(string_split(line, ';')) > len(string_split(line, ',')), ';', ',') AS delimiter
    FROM first_lines
)
SELECT ctype, delimiter,
       array_to_string([trim(lower(name), ' ') FOR name IN string_split(line, delimiter)], '|')
           AS header,
       count(*) AS n_files, count(DISTINCT pack_id) AS n_packs
FROM decoded WHERE line <> ''
GROUP BY ALL
