-- Warehouse users: distinct user rows of all events with a user id, blanks as NULL.
SELECT DISTINCT
       TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS INTEGER) AS user_id,
       CASE WHEN regexp_matches(firstName, '\S') THEN firstName END AS first_name,
       CASE WHEN regexp_matches(lastName, '\S') THEN lastName END AS last_name,
       CASE WHEN regexp_matches(gender, '\S') THEN gender END AS gender,
       CASE WHEN regexp_matches(level, '\S') THEN level END AS level
FROM listen_log
WHERE TRY_CAST(CASE WHEN regexp_matches(userId, '\S') THEN userId END AS INTEGER) IS NOT NULL
