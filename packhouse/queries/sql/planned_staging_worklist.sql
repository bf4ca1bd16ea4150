-- uses: plan_staging_steps
WITH work AS (
    SELECT id, [line FOR line IN list_concat(kx_cmds, planned) IF line IS NOT NULL] AS lines
    FROM origins LEFT JOIN (
        SELECT origin_id AS id,
               list(concat_ws(' ', action, source, '->', target) ORDER BY step_no) AS planned
        FROM plan_staging_steps GROUP BY origin_id
    ) USING (id)
    WHERE is_open AND is_valid AND coalesce(kx_cmds, planned) IS NOT NULL
)
SELECT id AS origin_id, row_number() OVER (ORDER BY id) AS run_order,
       len([line FOR line IN lines IF line <> ''])::INT AS n_steps,
       coalesce(array_to_string(lines, chr(10)), '') AS steps
FROM work
