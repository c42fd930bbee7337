-- Consolidated event rows: every CSV row whose artist is not exactly empty, eleven text columns.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv
WHERE artist <> ''
