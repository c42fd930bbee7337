-- Time dimension: distinct play timestamps (UTC, milliseconds kept) with calendar parts, Monday = 0.
WITH starts AS (
    SELECT DISTINCT epoch_ms(ts) AS start_time
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM starts
