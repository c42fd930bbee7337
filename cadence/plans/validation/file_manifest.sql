-- Files under log_data/ (any depth) whose name matches *.json.
SELECT path, bytes, modified_at
FROM file_listing
WHERE starts_with(path, 'log_data/') AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^/]*\.json$')
