-- uses: downloaded_records
WITH typed AS (
    SELECT *, regexp_extract(string_split(path, '/')[-1], '^wdquery-(.+)\.csv$', 1) AS country, {
        code: cells[1], item: cells[2], label_en: cells[3], label_es: cells[4], local_id: cells[5],
        osmid_min: try_cast(regexp_extract(cells[6], '^[0-9]+$') AS BIGINT), ldc: cells[7]
    } AS r
    FROM downloaded_records WHERE is_current AND country <> ''
)
SELECT download_id, record_no, country,
       CASE WHEN len(cells) <> 7 THEN 'field_count'
            WHEN r.osmid_min IS NULL AND cells[6] IS NOT NULL THEN 'bad_osm_id'
            ELSE 'ok' END AS status,
       unnest(if(status = 'ok', r, NULL))
FROM typed
