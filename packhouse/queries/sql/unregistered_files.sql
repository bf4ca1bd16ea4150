-- uses: file_report_step2
SELECT *, string_split(fname, '.')[-1] AS ext
FROM file_report_step2 ANTI JOIN origins ON fhash = hash
WHERE is_valid
