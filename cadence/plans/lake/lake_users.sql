-- Lake users: distinct user rows of plays with a non-NULL user id.
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND userId IS NOT NULL
