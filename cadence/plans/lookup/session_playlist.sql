-- Playlist of the lowest (user_id, session_id) present, in item order.
WITH library AS (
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
),
key AS (SELECT user_id, session_id FROM library ORDER BY user_id, session_id LIMIT 1)
SELECT l.item_in_session, l.artist, l.song, l.first_name, l.last_name
FROM library l JOIN key k ON k.user_id = l.user_id AND k.session_id = l.session_id
ORDER BY l.item_in_session
