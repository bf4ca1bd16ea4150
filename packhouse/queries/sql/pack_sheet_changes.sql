-- uses: collect_pack_sheets
WITH steps AS (
    SELECT download_id, lag(download_id) OVER (PARTITION BY path ORDER BY fetched_at, download_id)
        AS previous_download_id
    FROM csv_downloads WHERE body <> '' AND ends_with(path, '-donatedPack.csv')
    QUALIFY previous_download_id IS NOT NULL
), held AS (
    SELECT * FROM collect_pack_sheets WHERE status = 'ok'
    QUALIFY record_no = max(record_no) OVER (PARTITION BY download_id, pack_id)
), touched AS (
    SELECT DISTINCT s.download_id, pack_id, previous_download_id
    FROM steps s JOIN held h ON h.download_id IN (s.download_id, previous_download_id)
)
SELECT t.*,
       CASE WHEN o.pack_id IS NULL THEN 'added' WHEN n.pack_id IS NULL THEN 'removed'
            WHEN o.donor_id IS DISTINCT FROM n.donor_id OR o.user_resp IS DISTINCT FROM n.user_resp
              OR o.accepted_date IS DISTINCT FROM n.accepted_date THEN 'changed' END AS change,
       o.donor_id AS old_donor_id, n.donor_id AS new_donor_id,
       o.user_resp AS old_user_resp, n.user_resp AS new_user_resp,
       o.accepted_date AS old_accepted_date, n.accepted_date AS new_accepted_date
FROM touched t
LEFT JOIN held o ON o.pack_id = t.pack_id AND o.download_id = t.previous_download_id
LEFT JOIN held n ON n.pack_id = t.pack_id AND n.download_id = t.download_id
WHERE change IS NOT NULL
