SELECT DISTINCT * REPLACE (lower(username) AS username),
       if(fname LIKE '%.%', lower(string_split(fname, '.')[-1]), '') AS ext
FROM upload_events
