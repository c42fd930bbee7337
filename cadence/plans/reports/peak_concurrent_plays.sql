-- Most plays running at one moment of each day; a play ends with its length or its session's next later play.
WITH plays AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
    FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0 AND isfinite(length)
),
times AS (SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS next_ts
          FROM (SELECT DISTINCT sessionId, ts FROM plays WHERE sessionId IS NOT NULL)),
spans AS (
    SELECT p.ts AS begin_ms, least(p.ts + CAST(ceil(p.length) AS BIGINT) * 1000, coalesce(t.next_ts, 9000000000000000)) AS end_ms
    FROM plays p LEFT JOIN times t ON t.sessionId = p.sessionId AND t.ts = p.ts
),
steps AS (
    SELECT at_ms, sum(step) AS step FROM (
        SELECT begin_ms AS at_ms, 1 AS step FROM spans UNION ALL SELECT end_ms, -1 FROM spans
        UNION ALL SELECT DISTINCT begin_ms // 86400000 * 86400000, 0 FROM spans
    ) GROUP BY at_ms
),
running AS (SELECT at_ms, sum(step) OVER (ORDER BY at_ms) AS n FROM steps),
ranked AS (SELECT *, row_number() OVER (PARTITION BY at_ms // 86400000 ORDER BY n DESC, at_ms) AS r FROM running)
SELECT CAST(epoch_ms(at_ms) AS DATE) AS day, CAST(n AS BIGINT) AS peak_plays, epoch_ms(at_ms) AS peak_at
FROM ranked WHERE r = 1 AND at_ms // 86400000 IN (SELECT begin_ms // 86400000 FROM spans)
