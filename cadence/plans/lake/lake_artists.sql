-- Lake artists: one row per artist id, taken from its first record in arrival order.
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL
)
WHERE rn = 1
