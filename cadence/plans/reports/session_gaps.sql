-- Per listener: events, logged session ids, and sessions inferred from gaps of more than 30 minutes.
WITH rows AS (
    SELECT DISTINCT * FROM listen_log WHERE userId <> '' AND ts IS NOT NULL
),
ordered AS (
    SELECT userId, ts, sessionId,
           lag(ts) OVER (PARTITION BY userId ORDER BY ts, src_file, src_line) AS prev_ts
    FROM rows
)
SELECT userId AS user_id,
       count(*) AS events,
       count(DISTINCT sessionId) AS logged_sessions,
       count(*) FILTER (WHERE prev_ts IS NULL OR ts - prev_ts > 1800000) AS inferred_sessions
FROM ordered
GROUP BY userId
