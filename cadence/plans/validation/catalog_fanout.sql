-- (title, artist) pairs with several catalog records, with the plays they match.
WITH groups AS (
    SELECT title, artist_name, count(*) AS records, count(DISTINCT song_id) AS song_ids
    FROM song_catalog
    WHERE title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY title, artist_name
    HAVING count(*) > 1
),
plays AS (
    SELECT song, artist, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY song, artist
)
SELECT g.title, g.artist_name, g.records, g.song_ids, CAST(coalesce(p.plays, 0) AS BIGINT) AS plays
FROM groups g LEFT JOIN plays p ON p.song = g.title AND p.artist = g.artist_name
