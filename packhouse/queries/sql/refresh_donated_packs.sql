-- uses: collect_pack_sheets
WITH incoming AS (
    SELECT pack_id, donor_id, user_resp, accepted_date
    FROM collect_pack_sheets WHERE status = 'ok' AND is_current
    QUALIFY row_number() OVER (
        PARTITION BY pack_id ORDER BY fetched_at DESC, download_id DESC, record_no DESC) = 1
)
SELECT i.*, CASE WHEN p.pack_id IS NULL THEN 'inserted'
                 WHEN i.donor_id IS DISTINCT FROM p.donor_id
                   OR i.user_resp IS DISTINCT FROM p.user_resp
                   OR i.accepted_date IS DISTINCT FROM p.accepted_date THEN 'updated'
                 ELSE 'unchanged' END AS change
FROM incoming i LEFT JOIN donated_packs p ON p.pack_id = i.pack_id
UNION ALL
SELECT *, 'kept' FROM donated_packs ANTI JOIN incoming USING (pack_id)
