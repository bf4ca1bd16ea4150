WITH seen AS (
    SELECT origin_id, geom, srid,
           origin_id = min(origin_id) OVER (PARTITION BY geom, srid) AS is_new,
           origin_id > min(origin_id) OVER (
               PARTITION BY geom, srid, lower(trim(street, ' ')), lower(trim(num, ' '))) AS agrees
    FROM staged_features WHERE geom IS NOT NULL
)
SELECT origin_id, count(*) AS n_shapes, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (agrees) AS n_confirmed, n_shapes - n_new - n_confirmed AS n_conflicting,
       n_new / n_shapes AS new_share
FROM (SELECT origin_id, geom, srid, is_new, bool_or(agrees) AS agrees FROM seen GROUP BY ALL)
GROUP BY origin_id
