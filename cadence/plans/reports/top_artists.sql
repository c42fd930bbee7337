-- The ten most played artists of the relational fact, with play and listener counts.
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
    SELECT artist_id, artist_name AS name FROM (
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
songplays AS (
    SELECT TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, b.song_id, b.artist_id
    FROM (SELECT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL) p
    LEFT JOIN best b ON b.title = p.song AND b.name = p.artist AND b.duration = CAST(p.length AS FLOAT)
)
SELECT c.artist_id, a.name, c.plays, c.listeners
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id) c
LEFT JOIN artists a ON a.artist_id = c.artist_id
ORDER BY c.plays DESC, c.artist_id
LIMIT 10
