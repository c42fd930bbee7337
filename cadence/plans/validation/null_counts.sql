-- NULL count of every column of the activity log.
SELECT 'src_file' AS column_name, count(*) FILTER (WHERE "src_file" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'src_line' AS column_name, count(*) FILTER (WHERE "src_line" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'artist' AS column_name, count(*) FILTER (WHERE "artist" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'auth' AS column_name, count(*) FILTER (WHERE "auth" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'firstName' AS column_name, count(*) FILTER (WHERE "firstName" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'itemInSession' AS column_name, count(*) FILTER (WHERE "itemInSession" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'lastName' AS column_name, count(*) FILTER (WHERE "lastName" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'length' AS column_name, count(*) FILTER (WHERE "length" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'level' AS column_name, count(*) FILTER (WHERE "level" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'location' AS column_name, count(*) FILTER (WHERE "location" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'method' AS column_name, count(*) FILTER (WHERE "method" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'page' AS column_name, count(*) FILTER (WHERE "page" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'registration' AS column_name, count(*) FILTER (WHERE "registration" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'sessionId' AS column_name, count(*) FILTER (WHERE "sessionId" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'song' AS column_name, count(*) FILTER (WHERE "song" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'ts' AS column_name, count(*) FILTER (WHERE "ts" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'userAgent' AS column_name, count(*) FILTER (WHERE "userAgent" IS NULL) AS null_count FROM listen_log
UNION ALL SELECT 'userId' AS column_name, count(*) FILTER (WHERE "userId" IS NULL) AS null_count FROM listen_log
