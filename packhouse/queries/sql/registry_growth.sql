WITH dated AS (
    SELECT jurisd_base_id, id, fmeta.size,
           date_trunc('month', make_timestamp(epoch_us(fmeta.modification)))::DATE AS month
    FROM origins JOIN jurisdictions ON osm_id = jurisd_osm_id
    WHERE is_valid AND fmeta.modification IS NOT NULL AND jurisd_base_id IS NOT NULL
), calendar AS (
    SELECT jurisd_base_id, unnest(generate_series(
        min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY jurisd_base_id
), monthly AS (
    SELECT jurisd_base_id, month, count(id) AS n_origins, coalesce(sum(size), 0)::BIGINT AS n_bytes
    FROM calendar LEFT JOIN dated USING (jurisd_base_id, month) GROUP BY ALL
)
SELECT *, (sum(n_origins) OVER so_far)::BIGINT AS total_origins,
       (sum(n_bytes) OVER so_far)::BIGINT AS total_bytes
FROM monthly WINDOW so_far AS (PARTITION BY jurisd_base_id ORDER BY month)
