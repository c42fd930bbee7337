-- Listeners of the most widely heard non-empty title (ties: lowest title), by user id.
WITH library AS (
SELECT song, user_id, first_name, last_name FROM (
    SELECT song, CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
           row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER) ORDER BY src_file DESC, src_line DESC) AS rn
    FROM event_csv
    WHERE artist <> '' AND userId <> ''
)
WHERE rn = 1
),
title AS (
    SELECT song FROM library WHERE song <> '' GROUP BY song ORDER BY count(*) DESC, song LIMIT 1
)
SELECT user_id, first_name, last_name FROM library WHERE song = (SELECT song FROM title)
ORDER BY user_id
