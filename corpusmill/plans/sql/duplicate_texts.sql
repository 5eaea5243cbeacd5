-- Non-empty texts stored under two or more paths.
SELECT min(src_file) AS first_src_file, count(DISTINCT src_file) AS paths, length(text) AS text_chars
FROM stored_docs
WHERE text <> ''
GROUP BY text
HAVING count(DISTINCT src_file) >= 2
