-- Fact rows per weekday (Sunday 0) through the time dimension cut to whole seconds.
WITH ev AS (
    SELECT CASE WHEN regexp_matches(song, '\S') THEN song END AS song,
           CASE WHEN regexp_matches(artist, '\S') THEN artist END AS artist,
           date_trunc('second', epoch_ms(ts)) AS start_time,
           TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS INTEGER) AS user_id,
           CASE WHEN regexp_matches(level, '\S') THEN level END AS level,
           sessionId AS session_id,
           CASE WHEN regexp_matches(location, '\S') THEN location END AS location,
           CASE WHEN regexp_matches(userAgent, '\S') THEN userAgent END AS user_agent
    FROM listen_log
),
cat AS (
    SELECT CASE WHEN regexp_matches(title, '\S') THEN title END AS title,
           CASE WHEN regexp_matches(artist_name, '\S') THEN artist_name END AS artist_name,
           CASE WHEN regexp_matches(song_id, '\S') THEN song_id END AS song_id,
           CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id
    FROM song_catalog
),
fact AS (
    SELECT DISTINCT ev.start_time, ev.user_id, ev.level, cat.song_id, cat.artist_id, ev.session_id, ev.location, ev.user_agent
    FROM ev JOIN cat ON ev.song = cat.title AND ev.artist = cat.artist_name
),
seconds AS (
    SELECT DISTINCT date_trunc('second', epoch_ms(ts)) AS start_time FROM listen_log WHERE ts IS NOT NULL
)
SELECT CAST(dayofweek(f.start_time) AS INTEGER) AS weekday, count(*) AS plays
FROM fact f
WHERE f.start_time IN (SELECT start_time FROM seconds)
GROUP BY 1
