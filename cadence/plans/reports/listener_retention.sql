-- Listeners per first-play day (UTC) and how many play again within the next 7 days.
WITH active AS (
    SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''
),
first AS (SELECT userId, min(day) AS cohort_day FROM active GROUP BY userId),
returned AS (
    SELECT DISTINCT a.userId
    FROM active a JOIN first f ON f.userId = a.userId
    WHERE a.day > f.cohort_day AND a.day <= f.cohort_day + 7
)
SELECT f.cohort_day, count(*) AS listeners, count(r.userId) AS retained,
       CAST(count(r.userId) AS DOUBLE) / count(*) AS retention
FROM first f LEFT JOIN returned r ON r.userId = f.userId
GROUP BY f.cohort_day
