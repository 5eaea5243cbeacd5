-- Crawl file versions whose last path segment ends exactly in '.txt'.
SELECT DISTINCT src_file, modified
FROM crawl_files
WHERE regexp_matches(regexp_extract(src_file, '[^/]*$'), '\.txt$')
