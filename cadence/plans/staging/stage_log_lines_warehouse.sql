-- Log lines that are one JSON object, staged by wire position: blanks as NULL, numbers typed; lines with a non-numeric value left out.
WITH objects AS (
    SELECT file_path, line_no, line
    FROM log_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
typed AS (
    SELECT file_path, line_no,
           CASE WHEN regexp_matches(json_extract_string(line, '$.artist'), '\S') THEN json_extract_string(line, '$.artist') END AS artist,
           CASE WHEN regexp_matches(json_extract_string(line, '$.auth'), '\S') THEN json_extract_string(line, '$.auth') END AS auth,
           CASE WHEN regexp_matches(json_extract_string(line, '$.firstName'), '\S') THEN json_extract_string(line, '$.firstName') END AS firstname,
           CASE WHEN regexp_matches(json_extract_string(line, '$.gender'), '\S') THEN json_extract_string(line, '$.gender') END AS gender,
           TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.itemInSession'), '\S') THEN json_extract_string(line, '$.itemInSession') END AS DECIMAL(38,9)) AS INTEGER) AS iteminsession,
           CASE WHEN regexp_matches(json_extract_string(line, '$.lastName'), '\S') THEN json_extract_string(line, '$.lastName') END AS lastname,
           TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.length'), '\S') THEN json_extract_string(line, '$.length') END AS DOUBLE) AS length,
           CASE WHEN regexp_matches(json_extract_string(line, '$.level'), '\S') THEN json_extract_string(line, '$.level') END AS level,
           CASE WHEN regexp_matches(json_extract_string(line, '$.location'), '\S') THEN json_extract_string(line, '$.location') END AS location,
           CASE WHEN regexp_matches(json_extract_string(line, '$.method'), '\S') THEN json_extract_string(line, '$.method') END AS method,
           CASE WHEN regexp_matches(json_extract_string(line, '$.page'), '\S') THEN json_extract_string(line, '$.page') END AS page,
           TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.registration'), '\S') THEN json_extract_string(line, '$.registration') END AS DECIMAL(38,9))) AS BIGINT) AS registration,
           TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.sessionId'), '\S') THEN json_extract_string(line, '$.sessionId') END AS DECIMAL(38,9)) AS INTEGER) AS sessionid,
           CASE WHEN regexp_matches(json_extract_string(line, '$.song'), '\S') THEN json_extract_string(line, '$.song') END AS song,
           TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.status'), '\S') THEN json_extract_string(line, '$.status') END AS DECIMAL(38,9)) AS INTEGER) AS status,
           epoch_ms(TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.ts'), '\S') THEN json_extract_string(line, '$.ts') END AS DECIMAL(38,9))) AS BIGINT)) AS ts,
           CASE WHEN regexp_matches(json_extract_string(line, '$.userAgent'), '\S') THEN json_extract_string(line, '$.userAgent') END AS useragent,
           TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.userId'), '\S') THEN json_extract_string(line, '$.userId') END AS DECIMAL(38,9)) AS INTEGER) AS userid,
           (CASE WHEN regexp_matches(json_extract_string(line, '$.itemInSession'), '\S') THEN json_extract_string(line, '$.itemInSession') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.itemInSession'), '\S') THEN json_extract_string(line, '$.itemInSession') END AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.itemInSession'), '\S') THEN json_extract_string(line, '$.itemInSession') END AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.length'), '\S') THEN json_extract_string(line, '$.length') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.length'), '\S') THEN json_extract_string(line, '$.length') END AS DOUBLE) IS NULL OR TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.length'), '\S') THEN json_extract_string(line, '$.length') END AS DOUBLE) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.registration'), '\S') THEN json_extract_string(line, '$.registration') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.registration'), '\S') THEN json_extract_string(line, '$.registration') END AS DECIMAL(38,9)) IS NULL OR TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.registration'), '\S') THEN json_extract_string(line, '$.registration') END AS DECIMAL(38,9))) AS BIGINT) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.sessionId'), '\S') THEN json_extract_string(line, '$.sessionId') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.sessionId'), '\S') THEN json_extract_string(line, '$.sessionId') END AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.sessionId'), '\S') THEN json_extract_string(line, '$.sessionId') END AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.status'), '\S') THEN json_extract_string(line, '$.status') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.status'), '\S') THEN json_extract_string(line, '$.status') END AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.status'), '\S') THEN json_extract_string(line, '$.status') END AS DECIMAL(38,9)) AS INTEGER) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.ts'), '\S') THEN json_extract_string(line, '$.ts') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.ts'), '\S') THEN json_extract_string(line, '$.ts') END AS DECIMAL(38,9)) IS NULL OR epoch_ms(TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.ts'), '\S') THEN json_extract_string(line, '$.ts') END AS DECIMAL(38,9))) AS BIGINT)) IS NULL)) OR (CASE WHEN regexp_matches(json_extract_string(line, '$.userId'), '\S') THEN json_extract_string(line, '$.userId') END IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.userId'), '\S') THEN json_extract_string(line, '$.userId') END AS DECIMAL(38,9)) IS NULL OR TRY_CAST(TRY_CAST(CASE WHEN regexp_matches(json_extract_string(line, '$.userId'), '\S') THEN json_extract_string(line, '$.userId') END AS DECIMAL(38,9)) AS INTEGER) IS NULL)) AS bad
    FROM objects
)
SELECT * EXCLUDE (bad) FROM typed WHERE NOT bad
