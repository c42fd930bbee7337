-- Per log-file day: files, files more than a day late, largest lag in hours after the day's end.
WITH files AS (
    SELECT CAST(substr(regexp_extract(path, '([^/]*)$', 1), 1, 10) AS DATE) AS file_day,
           (epoch_us(modified_at) - epoch_us(CAST(CAST(substr(regexp_extract(path, '([^/]*)$', 1), 1, 10) AS DATE) + 1 AS TIMESTAMP))) / 3600e6 AS lag_hours
    FROM file_listing
    WHERE starts_with(path, 'log_data/')
      AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^\d{4}-\d{2}-\d{2}-events.*\.json$')
)
SELECT file_day, count(*) AS files, count(*) FILTER (WHERE lag_hours > 24) AS late_files,
       CAST(max(lag_hours) AS DOUBLE) AS max_lag_hours
FROM files
GROUP BY file_day
