-- Hourly users: distinct user rows of plays, NULL ids kept.
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS userid, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong'
