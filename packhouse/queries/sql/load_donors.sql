-- uses: downloaded_records
SELECT try_cast(regexp_extract(cells[1], '^[0-9]+$') AS BIGINT) AS donor_id,
       cells[2] AS scope_label, cells[3] AS vat_id, cells[4] AS legal_name, cells[5] AS url,
       download_id, count(*) OVER (PARTITION BY donor_id) AS n_records
FROM downloaded_records
WHERE is_current AND ends_with(path, '-donor.csv') AND len(cells) = 5 AND donor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY donor_id ORDER BY fetched_at DESC, download_id DESC, record_no DESC) = 1
