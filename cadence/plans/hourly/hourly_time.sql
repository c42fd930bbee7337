-- Hourly time: calendar parts of every fact row, repeats kept; month and weekday (Sunday '0') as text.
WITH plays AS (
    SELECT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time,
           song, artist, CAST(round(length) AS DECIMAL(18,0)) AS len
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (
    SELECT p.start_time
    FROM plays p
    LEFT JOIN song_catalog c
      ON c.title = p.song AND c.artist_name = p.artist AND CAST(round(c.duration) AS DECIMAL(18,0)) = p.len
)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
