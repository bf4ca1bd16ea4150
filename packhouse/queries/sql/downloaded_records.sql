WITH files AS (
    SELECT download_id, path, fetched_at,
           row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, download_id DESC) = 1
               AS is_current,
           [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(
               regexp_replace(body, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*"?)+\n?'
           ) IF line <> chr(13) || chr(10)][2:] AS records
    FROM csv_downloads WHERE body <> ''
)
SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS record_no,
       [if(cell[2] = '"', replace(regexp_replace(cell[3:], '"$', ''), '""', '"'),
           nullif(cell[2:], ''))
        FOR cell IN regexp_extract_all(',' || unnest(records), ',(?:[^",]|"[^"]*"?)*')] AS cells
FROM files
