-- Per listener: plays, distinct (song, artist) pairs, seconds listened, first and last play.
WITH plays AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id,
       count(*) AS plays,
       count(DISTINCT struct_pack(s := song, a := artist)) AS distinct_songs,
       CAST(sum(length) AS DOUBLE) AS listened_seconds,
       epoch_ms(min(ts)) AS first_play,
       epoch_ms(max(ts)) AS last_play
FROM plays
GROUP BY userId
