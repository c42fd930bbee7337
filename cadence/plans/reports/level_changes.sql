-- Events whose level differs from the same user's previous event, ordered by ts, src_file, src_line.
WITH rows AS (
    SELECT DISTINCT * FROM listen_log WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
),
ordered AS (
    SELECT userId, ts, level,
           lag(level) OVER (PARTITION BY userId ORDER BY ts, src_file, src_line) AS prev
    FROM rows
)
SELECT userId AS user_id, epoch_ms(ts) AS changed_at, prev AS from_level, level AS to_level
FROM ordered
WHERE prev IS NOT NULL AND prev <> level
