-- One row per path in blog, news and magazines (first stored, then smallest text); bbs rows all stay.
SELECT src_file, kind, source_url, timestamp, domain, text, tokens, new_attr, stored_at
FROM (SELECT *, row_number() OVER (PARTITION BY kind, src_file ORDER BY stored_at, text) AS rn FROM stored_docs)
WHERE kind NOT IN ('blog', 'news', 'magazines') OR rn = 1
