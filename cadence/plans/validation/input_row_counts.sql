-- Row count of each raw input.
SELECT 'song_catalog' AS table_name, count(*) AS row_count FROM song_catalog
UNION ALL SELECT 'listen_log', count(*) FROM listen_log
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'event_csv', count(*) FROM event_csv
