-- Artist library: one row per (user_id, session_id, item_in_session), the last row in arrival order wins.
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
    SELECT CAST(userId AS INTEGER) AS user_id,
           CAST(sessionId AS INTEGER) AS session_id,
           CAST(itemInSession AS INTEGER) AS item_in_session,
           artist, song, firstName AS first_name, lastName AS last_name,
           row_number() OVER (PARTITION BY CAST(userId AS INTEGER), CAST(sessionId AS INTEGER),
                                           CAST(itemInSession AS INTEGER)
                              ORDER BY src_file DESC, src_line DESC) AS rn
    FROM event_csv
    WHERE artist <> '' AND userId <> '' AND sessionId <> '' AND itemInSession <> ''
)
WHERE rn = 1
