SELECT id AS origin_id, row_number() OVER (ORDER BY id) AS run_order,
       len([line FOR line IN kx_cmds IF line <> ''])::INT AS n_steps,
       coalesce(array_to_string([line FOR line IN kx_cmds IF line IS NOT NULL], chr(10)), '')
           AS steps
FROM origins WHERE is_open AND is_valid AND kx_cmds IS NOT NULL
