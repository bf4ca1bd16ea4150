-- uses: collect_pack_sheets
WITH states AS (
    SELECT * FROM collect_pack_sheets WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY pack_id, fetched_at ORDER BY download_id DESC, record_no DESC) = 1
), starts AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY pack_id ORDER BY fetched_at)
    QUALIFY row_number() OVER in_time = 1 OR user_resp IS DISTINCT FROM lag(user_resp) OVER in_time
)
SELECT pack_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY pack_id ORDER BY fetched_at) AS valid_to, user_resp
FROM starts
