-- Hourly artists: distinct artist rows with coordinates rounded half away from zero.
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lattitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalog
