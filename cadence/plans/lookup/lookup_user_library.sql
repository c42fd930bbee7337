-- User library: one row per (song, user_id), the last row in arrival order gives the names.
SELECT song, user_id, first_name, last_name FROM (
    SELECT song, CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
           row_number() OVER (PARTITION BY song, CAST(userId AS INTEGER) ORDER BY src_file DESC, src_line DESC) AS rn
    FROM event_csv
    WHERE artist <> '' AND userId <> ''
)
WHERE rn = 1
