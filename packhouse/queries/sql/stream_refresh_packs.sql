-- uses: collect_pack_sheets
SELECT pack_id, donor_id, user_resp, accepted_date, download_id
FROM (FROM donated_packs UNION ALL BY NAME FROM collect_pack_sheets WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY pack_id ORDER BY fetched_at DESC NULLS LAST, download_id DESC, record_no DESC) = 1
