-- User dimension: names and gender of each user's first play, level of the last play, in arrival order.
WITH plays AS (
    SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, src_file, src_line
    FROM listen_log
    WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file, src_line) AS rn FROM plays
),
lasts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, src_line DESC) AS rn FROM plays
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM firsts f
JOIN lasts l ON l.user_id = f.user_id AND l.rn = 1
WHERE f.rn = 1
