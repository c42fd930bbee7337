-- Plays, listeners and paid plays per UTC hour; a line delivered twice counts once.
WITH plays AS (
    SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start,
       count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM plays
GROUP BY 1
