-- Plays matching no catalog record on title and artist name, grouped by (song, artist).
SELECT l.song, l.artist, count(*) AS plays, count(DISTINCT CASE WHEN l.userId <> '' THEN l.userId END) AS listeners
FROM listen_log l
WHERE l.page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist)
GROUP BY l.song, l.artist
