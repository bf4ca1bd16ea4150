-- uses: registry_growth
WITH fitted AS (
    SELECT jurisd_base_id, count(*) AS n_months,
           if(n_months = 1, 0, covar_pop(n_bytes, x) / var_pop(x)) AS slope,
           avg(n_bytes) - slope * avg(x) AS intercept
    FROM (
        SELECT *, row_number() OVER (PARTITION BY jurisd_base_id ORDER BY month) - 1 AS x
        FROM registry_growth
    )
    GROUP BY jurisd_base_id
)
SELECT jurisd_base_id, n_months, intercept, slope,
       list_sum([greatest(intercept + slope * x, 0) FOR x IN range(n_months, n_months + 12)])
           AS next_year_bytes
FROM fitted
