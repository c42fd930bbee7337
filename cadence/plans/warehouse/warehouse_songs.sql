-- Warehouse songs: distinct song rows of catalog records with a song id, blanks as NULL.
SELECT DISTINCT
       CASE WHEN regexp_matches(song_id, '\S') THEN song_id END AS song_id,
       CASE WHEN regexp_matches(title, '\S') THEN title END AS title,
       CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id,
       CAST(year AS INTEGER) AS year,
       CAST(duration AS DOUBLE) AS duration
FROM song_catalog
WHERE regexp_matches(song_id, '\S')
