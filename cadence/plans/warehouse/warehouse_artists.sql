-- Warehouse artists: distinct artist rows of catalog records with an artist id, blanks as NULL.
SELECT DISTINCT
       CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id,
       CASE WHEN regexp_matches(artist_name, '\S') THEN artist_name END AS name,
       CASE WHEN regexp_matches(artist_location, '\S') THEN artist_location END AS location,
       CAST(artist_latitude AS DOUBLE) AS latitude,
       CAST(artist_longitude AS DOUBLE) AS longitude
FROM song_catalog
WHERE regexp_matches(artist_id, '\S')
