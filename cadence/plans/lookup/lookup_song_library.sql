-- Song library: one row per (session_id, item_in_session), the last row in arrival order wins.
SELECT session_id, item_in_session, artist, song, length FROM (
    SELECT CAST(sessionId AS INTEGER) AS session_id,
           CAST(itemInSession AS INTEGER) AS item_in_session,
           artist, song,
           CAST(CAST(NULLIF(length, '') AS DOUBLE) AS FLOAT) AS length,
           row_number() OVER (PARTITION BY CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM event_csv
    WHERE artist <> '' AND sessionId <> '' AND itemInSession <> ''
)
WHERE rn = 1
