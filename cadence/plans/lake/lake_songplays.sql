-- Lake fact (key column left out): every pair of a log event and a catalog record with the same title
-- and artist name.
SELECT epoch_ms(l.ts) AS start_time,
       CAST(year(epoch_ms(l.ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(l.ts)) AS INTEGER) AS month,
       l.userId AS user_id,
       l.level,
       c.song_id,
       c.artist_id,
       CAST(l.sessionId AS BIGINT) AS session_id,
       l.location,
       l.userAgent AS user_agent
FROM listen_log l
JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name
