-- Loaded fact: plays without those breaking NOT NULL or width rules, keyed densely from 0 and matched with the songs and
-- artists that keep these rules themselves.
WITH file_firsts AS (
    SELECT c.*
    FROM song_catalog c
    WHERE c.src_line = (SELECT min(d.src_line) FROM song_catalog d WHERE d.src_file = c.src_file)
),
songs AS (
    SELECT song_id, title, artist_id, CAST(duration AS FLOAT) AS duration
    FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
        FROM file_firsts WHERE song_id IS NOT NULL
    ) WHERE rn = 1 AND length(song_id) <= 30 AND length(title) <= 100 AND coalesce(length(artist_id), 0) <= 40
),
artists AS (
    SELECT artist_id, artist_name AS name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
        FROM file_firsts WHERE artist_id IS NOT NULL
    ) WHERE rn = 1 AND length(artist_id) <= 30 AND length(artist_name) <= 100
        AND coalesce(length(artist_location), 0) <= 100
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
plays AS (
    SELECT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY epoch_ms(p.ts), p.src_file, p.src_line) - 1 AS BIGINT) AS songplay_id,
       epoch_ms(p.ts) AS start_time,
       TRY_CAST(p.userId AS INTEGER) AS user_id,
       p.level,
       b.song_id,
       b.artist_id,
       p.sessionId AS session_id,
       p.location,
       p.userAgent AS user_agent
FROM plays p
LEFT JOIN best b
  ON b.title = p.song AND b.name = p.artist AND b.duration = CAST(p.length AS FLOAT)
WHERE TRY_CAST(p.userId AS INTEGER) IS NOT NULL
  AND coalesce(length(p.level), 0) <= 20 AND coalesce(length(b.song_id), 0) <= 20
  AND coalesce(length(b.artist_id), 0) <= 20 AND coalesce(length(p.location), 0) <= 80
  AND coalesce(length(p.userAgent), 0) <= 200
