WITH files AS (
    SELECT id, [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(
               regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*"?)+\n?'
           ) IF line <> chr(13) || chr(10)][2:] AS records
    FROM origins JOIN store_files ON name = fhash || '.' || fmeta.ext AND sha256(content) = fhash
    WHERE is_open AND is_valid AND ctype = 'enderecos' AND lower(fmeta.ext) = 'csv'
), split AS (
    SELECT id, generate_subscripts(records, 1) AS record_no,
        [if(cell[2] = '"', replace(regexp_replace(cell[3:], '"$', ''), '""', '"'),
            nullif(cell[2:], ''))
         FOR cell IN regexp_extract_all(',' || unnest(records), ',(?:[^",]|"[^"]*"?)*')] AS cells
    FROM files
), typed AS (
    SELECT *, {
        gid: try_cast(regexp_extract(cells[1], '^[0-9]+$') AS BIGINT),
        street: cells[2], house_number: cells[3], postcode: cells[4],
        x: try_cast(regexp_extract(cells[5], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
        y: try_cast(regexp_extract(cells[6], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
        surveyed: try_cast(regexp_extract(cells[7], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
    } AS r FROM split
)
SELECT id AS origin_id, record_no,
       CASE WHEN len(cells) <> 7 THEN 'field_count'
            WHEN r.gid IS NULL AND cells[1] IS NOT NULL OR r.x IS NULL AND cells[5] IS NOT NULL
              OR r.y IS NULL AND cells[6] IS NOT NULL OR r.surveyed IS NULL AND cells[7] IS NOT NULL
            THEN 'bad_value' ELSE 'ok' END AS status,
       unnest(if(status = 'ok', r, NULL))
FROM typed
