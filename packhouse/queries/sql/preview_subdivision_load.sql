-- uses: normalize_subdivisions, load_jurisdictions_from_csv
WITH added AS (
    SELECT parent_abbrev, count(isolabel_ext) OVER (PARTITION BY isolabel_ext) > 1 AS clashes
    FROM load_jurisdictions_from_csv QUALIFY is_new
), counted AS (
    SELECT parent_abbrev AS country, count(*) AS n_candidates,
        count(*) FILTER (osm_id IN (SELECT osm_id FROM jurisdictions)) AS n_known,
        (SELECT count(*) FROM added WHERE parent_abbrev = c.parent_abbrev) AS n_new,
        (SELECT count(*) FROM added WHERE parent_abbrev = c.parent_abbrev AND clashes) AS n_clashes
    FROM normalize_subdivisions c GROUP BY parent_abbrev
)
SELECT country, n_candidates, n_known, n_candidates - n_known - n_new AS n_repeated,
       n_new, n_clashes AS n_label_clashes
FROM counted
