-- Catalog names equal to those of unmatched plays once blanks at the ends and case are ignored.
WITH unmatched AS (
    SELECT song, artist, count(*) AS plays FROM listen_log l
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist)
    GROUP BY song, artist
),
blank AS (SELECT concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)) AS b)
SELECT DISTINCT song, artist, title, artist_name, plays
FROM unmatched, song_catalog, blank
WHERE lower(trim(song, b)) = lower(trim(title, b)) AND lower(trim(artist, b)) = lower(trim(artist_name, b))
  AND trim(song, b) <> '' AND trim(artist, b) <> ''
