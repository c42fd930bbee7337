-- Per song, the ten songs that share most sessions with it, ties by name.
WITH heard AS (
    SELECT DISTINCT sessionId, song, artist FROM listen_log
    WHERE page = 'NextSong' AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
),
pairs AS (
    SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank FROM pairs
)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, other_song, other_artist, sessions FROM ranked WHERE rank <= 10
