-- Events, active users and listening users per UTC day; a line delivered twice counts once.
WITH rows AS (SELECT DISTINCT * FROM listen_log WHERE ts IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(*) AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_users,
       count(DISTINCT CASE WHEN userId <> '' AND page = 'NextSong' THEN userId END) AS listening_users
FROM rows
GROUP BY 1
