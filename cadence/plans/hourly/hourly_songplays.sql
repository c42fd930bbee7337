-- Hourly fact: every play left-joined to catalog records on title, artist name and rounded length,
-- keyed by the MD5 of session id and start second.
WITH plays AS (
    SELECT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time,
           TRY_CAST(userId AS INTEGER) AS userid,
           level,
           sessionId AS sessionid,
           location,
           userAgent AS user_agent,
           song,
           artist,
           CAST(round(length) AS DECIMAL(18,0)) AS len
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time, p.userid, p.level, c.song_id AS songid, c.artist_id AS artistid, p.sessionid,
       p.location, p.user_agent
FROM plays p
LEFT JOIN song_catalog c
  ON c.title = p.song AND c.artist_name = p.artist AND CAST(round(c.duration) AS DECIMAL(18,0)) = p.len
