-- Lake time: each distinct event time with its UTC date, timestamp, year and month.
WITH t AS (SELECT DISTINCT ts FROM listen_log WHERE ts IS NOT NULL)
SELECT ts,
       CAST(epoch_ms(ts) AS DATE) AS datetime,
       epoch_ms(ts) AS timestamp,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month
FROM t
