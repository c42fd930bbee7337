-- Plays per weekday (Monday 0) and level; a line delivered twice counts once.
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday, level, count(*) AS plays
FROM plays
GROUP BY 1, 2
