-- Hourly songs: distinct catalog song rows with durations rounded half away from zero.
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, CAST(year AS INTEGER) AS year,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalog
