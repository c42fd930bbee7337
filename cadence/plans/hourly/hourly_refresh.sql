-- Fact after one refresh: hourly fact over the staged log lines, without rows missing playid, start_time or userid.
WITH objects AS (
    SELECT file_path, line_no, line
    FROM log_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
typed AS (
    SELECT file_path, line_no,
           json_extract_string(line, '$.artist') AS artist,
           json_extract_string(line, '$.auth') AS auth,
           json_extract_string(line, '$.firstName') AS firstname,
           json_extract_string(line, '$.gender') AS gender,
           TRY_CAST(TRY_CAST(json_extract_string(line, '$.itemInSession') AS DECIMAL(38,9)) AS INTEGER) AS iteminsession,
           json_extract_string(line, '$.lastName') AS lastname,
           CAST(round(TRY_CAST(json_extract_string(line, '$.length') AS DECIMAL(38,9))) AS DECIMAL(18,0)) AS length,
           json_extract_string(line, '$.level') AS level,
           json_extract_string(line, '$.location') AS location,
           json_extract_string(line, '$.method') AS method,
           json_extract_string(line, '$.page') AS page,
           CAST(round(TRY_CAST(json_extract_string(line, '$.registration') AS DECIMAL(38,9))) AS DECIMAL(18,0)) AS registration,
           TRY_CAST(TRY_CAST(json_extract_string(line, '$.sessionId') AS DECIMAL(38,9)) AS INTEGER) AS sessionid,
           json_extract_string(line, '$.song') AS song,
           TRY_CAST(TRY_CAST(json_extract_string(line, '$.status') AS DECIMAL(38,9)) AS INTEGER) AS status,
           TRY_CAST(trunc(TRY_CAST(json_extract_string(line, '$.ts') AS DECIMAL(38,9))) AS BIGINT) AS ts,
           json_extract_string(line, '$.userAgent') AS useragent,
           TRY_CAST(TRY_CAST(NULLIF(json_extract_string(line, '$.userId'), '') AS DECIMAL(38,9)) AS INTEGER) AS userid,
           (json_extract_string(line, '$.itemInSession') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.itemInSession') AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(json_extract_string(line, '$.itemInSession') AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (json_extract_string(line, '$.length') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.length') AS DECIMAL(38,9)) IS NULL OR CAST(round(TRY_CAST(json_extract_string(line, '$.length') AS DECIMAL(38,9))) AS DECIMAL(18,0)) IS NULL)) OR (json_extract_string(line, '$.registration') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.registration') AS DECIMAL(38,9)) IS NULL OR CAST(round(TRY_CAST(json_extract_string(line, '$.registration') AS DECIMAL(38,9))) AS DECIMAL(18,0)) IS NULL)) OR (json_extract_string(line, '$.sessionId') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.sessionId') AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(json_extract_string(line, '$.sessionId') AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (json_extract_string(line, '$.status') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.status') AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(json_extract_string(line, '$.status') AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (json_extract_string(line, '$.ts') IS NOT NULL AND (TRY_CAST(json_extract_string(line, '$.ts') AS DECIMAL(38,9)) IS NULL OR TRY_CAST(trunc(TRY_CAST(json_extract_string(line, '$.ts') AS DECIMAL(38,9))) AS BIGINT) IS NULL)) OR (NULLIF(json_extract_string(line, '$.userId'), '') IS NOT NULL AND (TRY_CAST(NULLIF(json_extract_string(line, '$.userId'), '') AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(NULLIF(json_extract_string(line, '$.userId'), '') AS DECIMAL(38,9)) AS INTEGER) IS NULL)) AS bad
    FROM objects
),
staged AS (SELECT * EXCLUDE (bad) FROM typed WHERE NOT bad),
plays AS (
    SELECT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time,
           userid, level, sessionid, location, useragent AS user_agent, song, artist, length AS len
    FROM staged
    WHERE page = 'NextSong'
),
fact AS (
    SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
           p.start_time, p.userid, p.level, c.song_id AS songid, c.artist_id AS artistid, p.sessionid,
           p.location, p.user_agent
    FROM plays p
    LEFT JOIN song_catalog c
      ON c.title = p.song AND c.artist_name = p.artist AND CAST(round(c.duration) AS DECIMAL(18,0)) = p.len
)
SELECT * FROM fact WHERE playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL
