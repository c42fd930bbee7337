-- Distinct user rows of every file day's plays, rows without an id left out.
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS userid, firstName AS first_name, lastName AS last_name, gender, level,
       CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_day
FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
