-- Log positions holding more than one row, and whether the copies are identical.
WITH variants AS (SELECT *, count(*) AS n FROM listen_log GROUP BY ALL)
SELECT src_file, src_line, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM variants
GROUP BY src_file, src_line
HAVING sum(n) > 1
