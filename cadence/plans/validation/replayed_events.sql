-- Identical events recorded at more than one log position.
WITH pos AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
           registration, sessionId, song, status, ts, userAgent, userId, src_file, src_line
    FROM listen_log
)
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, userId AS user_id, page, count(*) AS positions
FROM pos
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
