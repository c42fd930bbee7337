-- Songs whose session has another event before their length has passed; identical events count once.
WITH events AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
    FROM listen_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL
),
plays AS (
    SELECT p.song, p.artist, p.length, p.ts,
           (SELECT min(e.ts) FROM events e WHERE e.sessionId = p.sessionId AND e.ts > p.ts) AS next_ts
    FROM events p WHERE p.page = 'NextSong' AND p.length IS NOT NULL AND NOT isnan(p.length)
)
SELECT song, artist, count(*) AS plays, count(*) FILTER (next_ts - ts < length * 1000) AS skipped
FROM plays GROUP BY song, artist HAVING count(*) FILTER (next_ts - ts < length * 1000) > 0
