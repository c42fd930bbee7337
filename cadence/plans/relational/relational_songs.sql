-- Song dimension: first record of each catalog file, then the first row per song_id in arrival order.
WITH firsts AS (
    SELECT c.*
    FROM song_catalog c
    WHERE c.src_line = (SELECT min(d.src_line) FROM song_catalog d WHERE d.src_file = c.src_file)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) AS rn
    FROM firsts
    WHERE song_id IS NOT NULL
)
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS FLOAT) AS duration
FROM ranked
WHERE rn = 1
