-- Artist dimension: first record of each catalog file, then the first row per artist_id in arrival order.
WITH firsts AS (
    SELECT c.*
    FROM song_catalog c
    WHERE c.src_line = (SELECT min(d.src_line) FROM song_catalog d WHERE d.src_file = c.src_file)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) AS rn
    FROM firsts
    WHERE artist_id IS NOT NULL
)
SELECT artist_id,
       artist_name AS name,
       artist_location AS location,
       CAST(artist_latitude AS FLOAT) AS latitude,
       CAST(artist_longitude AS FLOAT) AS longitude
FROM ranked
WHERE rn = 1
