-- The refresh's two checks on the dimensions as built: users with NULL userid, songs with NULL songid.
WITH users AS (
    SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS userid, firstName, lastName, gender, level
    FROM listen_log WHERE page = 'NextSong'
),
songs AS (
    SELECT DISTINCT song_id AS songid, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
    FROM song_catalog
),
c1 AS (SELECT 1 AS check_no, CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE userid IS NULL) AS actual FROM users),
c2 AS (SELECT 2 AS check_no, CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE songid IS NULL) AS actual FROM songs)
SELECT CAST(check_no AS INTEGER) AS check_no, expected, actual, actual = expected AS passed FROM c1
UNION ALL
SELECT CAST(check_no AS INTEGER), expected, actual, actual = expected FROM c2 WHERE (SELECT actual FROM c1) = 0
