-- Log lines that are not exactly one JSON object.
SELECT file_path, line_no, line
FROM log_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
