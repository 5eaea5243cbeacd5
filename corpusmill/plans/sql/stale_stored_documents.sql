-- Stored documents whose source file is no longer in the crawl tree.
SELECT kind, src_file, count(*) AS rows, max(stored_at) AS last_stored
FROM stored_docs
WHERE src_file NOT IN (SELECT src_file FROM crawl_files)
GROUP BY kind, src_file
