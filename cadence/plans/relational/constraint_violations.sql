-- Per NOT NULL and width rule of the relational schema: candidate rows that would break it.
WITH file_firsts AS (
    SELECT c.* FROM song_catalog c
    WHERE c.src_line = (SELECT min(d.src_line) FROM song_catalog d WHERE d.src_file = c.src_file)
),
songs AS (
    SELECT song_id, title, artist_id, CAST(duration AS FLOAT) AS duration FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
        FROM file_firsts WHERE song_id IS NOT NULL) WHERE rn = 1
),
artists AS (
    SELECT artist_id, artist_name AS name, artist_location AS location FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
        FROM file_firsts WHERE artist_id IS NOT NULL) WHERE rn = 1
),
candidates AS (
    SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
    FROM songs s JOIN artists a ON a.artist_id = s.artist_id
    GROUP BY s.title, a.name, s.duration
),
best AS (
    SELECT c.title, c.name, c.duration, c.song_id, s.artist_id
    FROM candidates c JOIN songs s ON s.song_id = c.song_id
),
fact AS (
    SELECT p.ts, p.userId, p.level, b.song_id, b.artist_id, p.location, p.userAgent
    FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
    LEFT JOIN best b ON b.title = p.song AND b.name = p.artist AND b.duration = CAST(p.length AS FLOAT)
),
users AS (
    SELECT f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
    FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY src_file, src_line) AS rn
          FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')) f
    JOIN (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY src_file DESC, src_line DESC) AS rn
          FROM listen_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')) l
      ON l.userId = f.userId AND l.rn = 1
    WHERE f.rn = 1
)
SELECT 'songplays' AS table_name, 'start_time' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length,
       count(*) FILTER (WHERE ts IS NULL) AS violations FROM fact
UNION ALL SELECT 'songplays', 'user_id', 'not_null', NULL, count(*) FILTER (WHERE userId IS NULL OR userId = '') FROM fact
UNION ALL SELECT 'songplays', 'level', 'max_length', 20, count(*) FILTER (WHERE length(level) > 20) FROM fact
UNION ALL SELECT 'songplays', 'song_id', 'max_length', 20, count(*) FILTER (WHERE length(song_id) > 20) FROM fact
UNION ALL SELECT 'songplays', 'artist_id', 'max_length', 20, count(*) FILTER (WHERE length(artist_id) > 20) FROM fact
UNION ALL SELECT 'songplays', 'location', 'max_length', 80, count(*) FILTER (WHERE length(location) > 80) FROM fact
UNION ALL SELECT 'songplays', 'user_agent', 'max_length', 200, count(*) FILTER (WHERE length(userAgent) > 200) FROM fact
UNION ALL SELECT 'users', 'first_name', 'max_length', 50, count(*) FILTER (WHERE length(first_name) > 50) FROM users
UNION ALL SELECT 'users', 'last_name', 'max_length', 50, count(*) FILTER (WHERE length(last_name) > 50) FROM users
UNION ALL SELECT 'users', 'gender', 'max_length', 1, count(*) FILTER (WHERE length(gender) > 1) FROM users
UNION ALL SELECT 'users', 'level', 'max_length', 10, count(*) FILTER (WHERE length(level) > 10) FROM users
UNION ALL SELECT 'songs', 'song_id', 'max_length', 30, count(*) FILTER (WHERE length(song_id) > 30) FROM songs
UNION ALL SELECT 'songs', 'title', 'max_length', 100, count(*) FILTER (WHERE length(title) > 100) FROM songs
UNION ALL SELECT 'songs', 'artist_id', 'max_length', 40, count(*) FILTER (WHERE length(artist_id) > 40) FROM songs
UNION ALL SELECT 'artists', 'artist_id', 'max_length', 30, count(*) FILTER (WHERE length(artist_id) > 30) FROM artists
UNION ALL SELECT 'artists', 'name', 'max_length', 100, count(*) FILTER (WHERE length(name) > 100) FROM artists
UNION ALL SELECT 'artists', 'location', 'max_length', 100, count(*) FILTER (WHERE length(location) > 100) FROM artists
