-- Catalog (title, artist) pairs whose plays' 32-bit lengths match none of the pair's durations.
WITH plays AS (
    SELECT song, artist, CAST(length AS FLOAT) AS len
    FROM listen_log
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
),
durations AS (
    SELECT DISTINCT title AS song, artist_name AS artist, CAST(duration AS FLOAT) AS len
    FROM song_catalog
    WHERE title IS NOT NULL AND artist_name IS NOT NULL
),
pairs AS (SELECT song, artist, count(*) AS catalog_durations FROM durations GROUP BY song, artist),
marked AS (
    SELECT p.song, p.artist, p.len,
           EXISTS (SELECT 1 FROM durations d WHERE d.song = p.song AND d.artist = p.artist AND d.len = p.len) AS hit
    FROM plays p
    WHERE EXISTS (SELECT 1 FROM pairs q WHERE q.song = p.song AND q.artist = p.artist)
)
SELECT m.song, m.artist, count(*) AS plays,
       count(*) FILTER (WHERE NOT m.hit) AS mismatched_plays,
       count(DISTINCT CASE WHEN NOT m.hit THEN m.len END) AS distinct_lengths,
       CAST(any_value(q.catalog_durations) AS BIGINT) AS catalog_durations
FROM marked m JOIN pairs q ON q.song = m.song AND q.artist = m.artist
GROUP BY m.song, m.artist
HAVING count(*) FILTER (WHERE NOT m.hit) > 0
