-- uses: downloaded_records
WITH typed AS (
    SELECT *, try_cast(regexp_extract(cells[1], '^[0-9]+$') AS BIGINT) AS pack,
           try_cast(regexp_extract(cells[2], '^[0-9]+$') AS BIGINT) AS donor,
           try_cast(regexp_extract(cells[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS accepted
    FROM downloaded_records WHERE ends_with(path, '-donatedPack.csv')
)
SELECT download_id, record_no, path, fetched_at, is_current,
       CASE WHEN len(cells) <> 4 THEN 'field_count' WHEN pack IS NULL THEN 'bad_pack_id'
            WHEN donor IS NULL AND cells[2] IS NOT NULL THEN 'bad_donor_id'
            WHEN accepted IS NULL AND cells[4] IS NOT NULL THEN 'bad_date' ELSE 'ok' END AS status,
       if(status = 'ok', pack, NULL) AS pack_id, if(status = 'ok', donor, NULL) AS donor_id,
       if(status = 'ok', cells[3], NULL) AS user_resp,
       if(status = 'ok', accepted, NULL) AS accepted_date
FROM typed
