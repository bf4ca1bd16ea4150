-- uses: distinct_events
WITH centred AS (
    SELECT *, ln(1 + size) - median(ln(1 + size)) OVER (PARTITION BY ext) AS deviation
    FROM distinct_events WHERE size >= 0
), scored AS (
    SELECT *,
        deviation / (1.4826 * nullif(median(abs(deviation)) OVER (PARTITION BY ext), 0)) AS score
    FROM centred QUALIFY count(*) OVER (PARTITION BY ext) >= 20
)
SELECT event_id, ext, size, score, if(score < 0, 'small', 'large') AS direction
FROM scored WHERE abs(score) > 3.5
