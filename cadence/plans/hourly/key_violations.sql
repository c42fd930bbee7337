-- Declared-unique key values that repeat in the warehouse and hourly tables (NULL keys left out).
WITH wh_events AS (
    SELECT TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS INTEGER) AS user_id,
           CASE WHEN regexp_matches(firstName, '\S') THEN firstName END AS first_name,
           CASE WHEN regexp_matches(lastName, '\S') THEN lastName END AS last_name,
           CASE WHEN regexp_matches(gender, '\S') THEN gender END AS gender,
           CASE WHEN regexp_matches(level, '\S') THEN level END AS level
    FROM listen_log
),
wh_users AS (SELECT DISTINCT * FROM wh_events WHERE user_id IS NOT NULL),
wh_cat AS (
    SELECT CASE WHEN regexp_matches(song_id, '\S') THEN song_id END AS song_id,
           CASE WHEN regexp_matches(title, '\S') THEN title END AS title,
           CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id,
           CASE WHEN regexp_matches(artist_name, '\S') THEN artist_name END AS artist_name,
           CASE WHEN regexp_matches(artist_location, '\S') THEN artist_location END AS artist_location,
           artist_latitude, artist_longitude, year, duration
    FROM song_catalog
),
wh_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM wh_cat WHERE song_id IS NOT NULL),
wh_artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM wh_cat WHERE artist_id IS NOT NULL
),
plays AS (
    SELECT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time, sessionId, song, artist,
           CAST(round(length) AS DECIMAL(18,0)) AS len
    FROM listen_log WHERE page = 'NextSong'
),
fact AS (
    SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid, p.start_time
    FROM plays p
    LEFT JOIN song_catalog c
      ON c.title = p.song AND c.artist_name = p.artist AND CAST(round(c.duration) AS DECIMAL(18,0)) = p.len
),
hr_users AS (
    SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS userid, firstName, lastName, gender, level
    FROM listen_log WHERE page = 'NextSong'
),
hr_songs AS (
    SELECT DISTINCT song_id AS songid, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
    FROM song_catalog
)
SELECT 'warehouse_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM wh_users GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'warehouse_songs', song_id, count(*) FROM wh_songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'warehouse_artists', artist_id, count(*) FROM wh_artists GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'hourly_songplays', playid, count(*) FROM fact WHERE playid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'hourly_users', CAST(userid AS VARCHAR), count(*) FROM hr_users WHERE userid IS NOT NULL
          GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'hourly_songs', songid, count(*) FROM hr_songs WHERE songid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'hourly_time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM fact
          WHERE start_time IS NOT NULL GROUP BY 2 HAVING count(*) > 1
