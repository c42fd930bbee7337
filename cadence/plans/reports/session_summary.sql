-- One row per session: user, first and last event, events, plays and seconds listened.
WITH rows AS (SELECT DISTINCT * FROM listen_log WHERE sessionId IS NOT NULL)
SELECT CAST(sessionId AS INTEGER) AS session_id,
       min(CASE WHEN userId <> '' THEN userId END) AS user_id,
       epoch_ms(min(ts)) AS first_event,
       epoch_ms(max(ts)) AS last_event,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0) AS DOUBLE) AS listened_seconds
FROM rows
GROUP BY sessionId
