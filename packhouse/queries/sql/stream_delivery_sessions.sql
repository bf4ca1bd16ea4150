-- uses: distinct_events
WITH marked AS (
    SELECT *, uploaded_at - INTERVAL 30 MINUTE
        > lag(uploaded_at) OVER (PARTITION BY username ORDER BY uploaded_at) AS starts
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY username ORDER BY uploaded_at) AS delivery
    FROM marked
)
SELECT username, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at,
       count(*) AS n_uploads, count(DISTINCT pack_id) AS n_packs,
       coalesce(sum(size), 0)::BIGINT AS n_bytes
FROM numbered GROUP BY username, delivery
