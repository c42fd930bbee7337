-- Rows filed under a later day than their UTC event day.
WITH rows AS (
    SELECT DISTINCT src_file, src_line,
           CAST(epoch_ms(ts) AS DATE) AS event_day,
           CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day
    FROM listen_log WHERE ts IS NOT NULL
)
SELECT src_file, src_line, event_day, file_day, CAST(file_day - event_day AS INTEGER) AS days_late
FROM rows
WHERE event_day < file_day
