-- Lake songs: one row per song id, taken from its first record in arrival order.
SELECT song_id, title, artist_id, CAST(year AS BIGINT) AS year, duration
FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL
)
WHERE rn = 1
